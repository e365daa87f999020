"""The monthly store sheet on the six-row demo sheet plus odd rows."""

from __future__ import annotations

import pytest

from vitrine.operators import sheet

# The demo sheet: month, sales, store.
DEMO = [(1, "Janeiro", 3000, "Loja C"), (2, "Fevereiro", 3500, "Loja B"), (3, "Março", 4000, "Loja A"),
        (4, "Abril", 1200, "Loja B"), (5, "Maio", 1600, "Loja C"), (6, "Junho", 3500, "Loja C")]
# Made-up odd entries: a null store, a null amount, a padded label.
ODD = [(7, "julho ", None, "Loja C"), (8, "Agosto", 100, None), (9, "Marco", 50, "Loja C ")]
SCHEMA = "registro long, meses string, vendas long, lojas string"


def test_demo_totals_and_shares(spark):
    rows = spark.createDataFrame(DEMO, SCHEMA)
    totals = {r["lojas"]: r["faturamento_total"] for r in sheet.revenue_by_store_sheet(rows).collect()}
    assert totals == {"Loja A": 4000, "Loja B": 4700, "Loja C": 8100}
    shares = {r["lojas"]: r["participacao_pct"] for r in sheet.store_share(rows).collect()}
    assert shares["Loja C"] == pytest.approx(48.214, abs=1e-3)
    assert [r["lojas"] for r in sheet.distinct_first_seen(rows).collect()] == ["Loja C", "Loja B", "Loja A"]
    summary = sheet.store_sheet_summary(rows, "Loja C").first()
    assert (summary["participacao"], summary["total_fmt"]) == ("48.2%", "R$ 16,800.00")
    assert sheet.sheet_sales_max(rows).first()["limite"] == 4500


def test_odd_rows(spark):
    rows = spark.createDataFrame(DEMO + ODD, SCHEMA)
    totals = {r["lojas"]: r["faturamento_total"] for r in sheet.revenue_by_store_sheet(rows).collect()}
    assert totals["Loja C"] == 8100 and totals["Loja C "] == 50 and None not in totals
    shares = sheet.store_share(rows).collect()
    assert sum(r["participacao_pct"] for r in shares) == pytest.approx(100 - 100 * 100 / 16950)
    firsts = sheet.distinct_first_seen(rows).collect()
    assert [r["lojas"] for r in firsts][-2:] == [None, "Loja C "]
    assert [r["registro"] for r in sheet.sheet_store_rows(rows, "Loja C").collect()] == [1, 5, 6, 7]
    assert sheet.sheet_store_rows(rows, "Todos").count() == 9
    assert sheet.store_total_having(rows, "Loja Z").count() == 0
