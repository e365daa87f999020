"""Business rules on small hand-built sales rows, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from vitrine.operators import metrics, profile
from vitrine.operators.cleaning import strip_dimensions
from vitrine.operators.enrich import treat_sales
from vitrine.schema import RAW_SALES_SCHEMA

LOADED = dt.datetime(2025, 1, 1, 12, 0, 0)

# Made-up sales: one constant customer, city and state; odd rows cover a bad
# date, an unknown payment method, a copy, a loss and a half-cent tax.
EDGE_ROWS = [
    (1, "2023-01-15", "Loja Sul", "Mouse", "Acessórios", 2, 50.0, 30.0, "Crédito", "SUL"),
    (2, "2023-03-31", "Loja Sul", "Notebook", "Eletrônicos", 1, 1000.0, 700.0, "Boleto", "sul"),
    (3, "2024-01-10", "Loja Norte", "Mesa", "Móveis", 3, 200.0, 120.0, "Pix", "CENTRO-OESTE"),
    (4, "not-a-date", "Loja Norte", "Caneta", "Outros", 1, 2.5, 1.0, "Débito", "centro-oeste"),
    (5, "2024-02-29", "Loja Norte", "Mouse", "Acessórios", 1, 100.0, 40.0, "Vale", "Nordeste"),
    (6, "2024-02-29", "Loja Leste", "Monitor", "Eletrônicos", 1, 100.0, 120.0, "Pix", "Sudeste"),
    (6, "2024-02-29", "Loja Leste", "Monitor", "Eletrônicos", 1, 100.0, 120.0, "Pix", "Sudeste"),
]


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(i, d, "Cliente Teste", loja, prod, cat, q, p, c, pay, "Cidade", "UF", reg, LOADED)
            for i, d, loja, prod, cat, q, p, c, pay, reg in EDGE_ROWS]
    ordered = [(r[0], r[1], r[2], r[3], r[4], r[5], r[6], r[7], r[8], r[9], r[10], r[11], r[12], r[13])
               for r in rows]
    return spark.createDataFrame(ordered, RAW_SALES_SCHEMA)


@pytest.fixture(scope="module")
def treated(raw):
    return treat_sales(raw)


def test_derived_measures_to_the_cent(treated):
    got = {r["row_id"]: r for r in treated.collect()}
    expected = {  # gross, tax, fee, cost, profit, net
        0: (100, 10, 5, 75, 25, 90), 1: (1000, 75, 25, 800, 200, 925), 2: (600, 30, 0, 390, 210, 570),
        3: (2.5, 0.12, 0.12, 1.24, 1.26, 2.38), 4: (100, 10, None, None, None, 90),
        5: (100, 7.5, 0, 127.5, -27.5, 92.5), 6: (100, 7.5, 0, 127.5, -27.5, 92.5),
    }
    for row_id, values in expected.items():
        r = got[row_id]
        actual = (r["total_venda"], r["imposto_pago"], r["taxa_pagamento_pago"], r["custo_venda"],
                  r["lucro_venda"], r["faturamento"])
        for a, e in zip(actual, values, strict=True):
            assert (a is None and e is None) or a == pytest.approx(e, abs=1e-9), (row_id, actual)


def test_regions_merge_and_bad_dates_become_null(treated):
    rows = {r["row_id"]: r for r in treated.collect()}
    assert [rows[i]["regiao"] for i in range(7)] == ["Sul", "Sul", "Centro-Oeste", "Centro-Oeste",
                                                      "Nordeste", "Sudeste", "Sudeste"]
    assert rows[3]["data_venda"] is None
    assert rows[0]["data_venda"] == dt.datetime(2023, 1, 15)


def test_kpis_margin_and_year_change(treated):
    rows = strip_dimensions(treated)
    totals = metrics.kpi_totals(rows).first()
    assert (totals["vendas"], totals["faturamento_total"], totals["lucro_total"]) == (7, 2002.5, 381.26)
    assert metrics.kpi_margin(rows).first()["margem_pct"] == pytest.approx(19.0392, abs=1e-4)
    yoy = metrics.kpi_yoy_profit(rows).first()
    assert (yoy["lucro_base"], yoy["lucro_atual"]) == (225.0, 155.0)
    assert yoy["variacao_pct"] == pytest.approx(-31.111, abs=1e-3)


def test_monthly_series_fills_empty_months(treated):
    months = metrics.monthly_revenue(strip_dimensions(treated)).collect()
    assert len(months) == 14
    by_month = {r["mes"]: r["faturamento"] for r in months}
    assert by_month[dt.date(2023, 1, 31)] == 100
    assert by_month[dt.date(2023, 3, 31)] == 1000
    assert by_month[dt.date(2024, 2, 29)] == 300
    assert sum(1 for v in by_month.values() if v == 0) == 10


def test_store_scorecard(treated):
    table = {r["loja"]: r for r in metrics.store_scorecard(strip_dimensions(treated)).collect()}
    assert (table["Loja Sul"]["vendas"], table["Loja Sul"]["faturamento"], table["Loja Sul"]["custo"],
            table["Loja Sul"]["lucro"], table["Loja Sul"]["posicao"]) == (2, 1100, 875, 225, 1)
    assert (table["Loja Norte"]["faturamento"], table["Loja Norte"]["custo"],
            table["Loja Norte"]["lucro"]) == (702.5, 391.24, 211.26)
    assert (table["Loja Leste"]["lucro"], table["Loja Leste"]["posicao"]) == (-55, 3)


def test_top_products_net_and_gross_break_ties_by_name(treated):
    net = [(r["produto"], r["faturamento"]) for r in metrics.top_products_net(treated).collect()]
    assert net == [("Notebook", 925), ("Mesa", 570), ("Monitor", 185), ("Mouse", 180), ("Caneta", 2.38)]
    gross = [(r["produto"], r["faturamento"])
             for r in metrics.top_products_gross(strip_dimensions(treated)).collect()]
    assert gross == [("Notebook", 1000), ("Mesa", 600), ("Monitor", 200), ("Mouse", 200), ("Caneta", 2.5)]


def test_duplicate_count_sees_the_copy(raw):
    assert profile.duplicate_row_count(raw).first()["duplicadas"] == 1


def test_unknown_payment_pays_nothing_under_the_written_rule(raw):
    from vitrine.operators.enrich import derive_measures
    from vitrine.operators.cleaning import nan_as_null
    row = derive_measures(nan_as_null(raw), default_fee_rate=0.0).where(F.col("venda_id") == 5).first()
    assert (row["taxa_pagamento_pago"], row["lucro_venda"]) == (0.0, 50.0)


def test_cleaning_is_idempotent(spark, treated):
    once = strip_dimensions(treated)
    twice = strip_dimensions(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
