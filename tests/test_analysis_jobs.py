"""The analysis pages, the star schema, the repair of raw sales, the forecast, the tuning and the daily totals."""

from __future__ import annotations

import calendar
import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.functions.text import fold_text
from vitrine.operators import metrics
from vitrine.plans import beach, forecast, repair, sales, star
from vitrine.schema import RAW_SALES_SCHEMA
from vitrine.sources.tables import read_raw_sales
from vitrine.streaming.store_days import read_store_days, start_store_days_stream, store_days


def same(got, expected) -> bool:
    return got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_products_without_gross_come_last_and_have_no_class(spark):
    # Made-up sales: one product without gross, two with equal margins.
    rows = spark.createDataFrame([("C", "b", 10.0, 5.0, 5.0), ("C", "a", 20.0, 10.0, 10.0), ("C", "z", None, None, None)],
                                 "categoria string, produto string, total_venda double, custo_venda double, lucro_venda double")
    got = metrics.product_margin_ranking(rows).orderBy("posicao").collect()
    assert [(r["produto"], r["margem_pct"]) for r in got] == [("a", 50.0), ("b", 50.0), ("z", None)]
    got = metrics.product_abc_curve(rows.where("produto = 'z'")).collect()
    assert [(r["posicao"], r["acumulado_pct"], r["classe"]) for r in got] == [(1, None, None)]


def test_star_schema_joins_back_to_the_dashboard_rows(spark, data_root, tmp_path):
    path, out = data_dir(data_root, "odd"), str(tmp_path / "star")
    joined = star.star_schema_job(spark, path, out)
    assert joined.columns == star.FACT_COLUMNS
    for name, (key, columns) in star.DIMENSIONS.items():
        dimension = spark.read.parquet(f"{out}/{name}")
        assert dimension.select(columns).distinct().count() == dimension.count()
        joined = joined.join(dimension, key)
    expected = sales.dashboard_rows(spark, path, with_row_id=True).withColumn("dia", F.to_date("data_venda"))
    columns = [c for c in joined.columns if c in expected.columns]
    assert len(columns) == 14 and same(joined.select(columns), expected.select(columns))
    days = [r["dia"] for r in spark.read.parquet(f"{out}/calendar").orderBy("dia").collect()]
    assert len(days) == (days[-1] - days[0]).days + 1


def test_folded_text_ignores_case_accents_and_form(spark):
    words = ["MÓVEIS", "móveis", "Móveis", "moveis", "ｍóveis", "Movéis"]
    rows = spark.createDataFrame([(w,) for w in words], "w string")
    assert {r[0] for r in rows.select(fold_text("w")).collect()} == {"moveis"}


def test_repair_splits_all_records_and_mends_values(spark, data_root, tmp_path):
    path, out = data_dir(data_root, "odd"), str(tmp_path / "r")
    got = repair.sales_repair_job(spark, path, out)
    raw = read_raw_sales(spark, path)
    ids = [r[0] for r in got.select("venda_id").collect()]
    aside = [r[0] for r in spark.read.parquet(f"{out}/set_aside").where("motivo != ''").select("venda_id").collect()]
    assert Counter(ids + aside) == Counter(r[0] for r in raw.select("venda_id").distinct().collect())
    amounts = ["data_venda", "total_venda", "imposto_pago", "taxa_pagamento_pago", "custo_venda", "lucro_venda"]
    assert got.where(" or ".join(f"{c} is null" for c in amounts)).isEmpty()


def test_repaired_spelling_and_day_first_date(spark):
    # A made-up record with a day-first date and mistyped names.
    row = {f.name: None for f in RAW_SALES_SCHEMA.fields} | {
        "venda_id": 1, "data_venda": "31/01/2024", "categoria": " eletronicos ", "forma_pagamento": "CREDITO",
        "regiao": "centro-oeste", "loja": "\tLoja Sul", "quantidade": 2, "preco_unitario": 10.0, "custo_unitario": float("nan")}
    raw = spark.createDataFrame([tuple(row.values())], RAW_SALES_SCHEMA)
    got = repair.repair_values(raw).first()
    assert (got["data_venda"], got["categoria"], got["forma_pagamento"], got["regiao"], got["loja"]) == (
        dt.datetime(2024, 1, 31), "Eletrônicos", "Crédito", "Centro-Oeste", "Loja Sul")
    assert raw.select(repair.missing_values(raw)).first()[0] == "custo_unitario"


def test_short_history_is_forecast_by_its_mean(spark):
    rows = [("L", dt.date(2024, m, d), v) for m, d, v in [(1, 31, 10.0), (2, 29, 20.0), (3, 31, 30.0), (4, 30, 60.0)]]
    got = forecast.forecast_months(spark.createDataFrame(rows, "loja string, mes date, faturamento double")).orderBy("mes").collect()
    assert [(r["mes"].month, r["realizado"], r["previsao"]) for r in got] == [
        (2, 20.0, 10.0), (3, 30.0, 10.0), (4, 60.0, 10.0), (5, None, 30.0), (6, None, 30.0), (7, None, 30.0)]


def test_forecast_follows_a_steady_trend_and_no_chance_one(spark):
    months = [dt.date(2023 + m // 12, m % 12 + 1, calendar.monthrange(2023 + m // 12, m % 12 + 1)[1]) for m in range(24)]
    season = [100.0 + 30 * (m % 12) for m in range(24)]
    rows = [("up", d, s + 5 * m) for m, (d, s) in enumerate(zip(months, season, strict=True))]
    rows += [("flat", d, s + (m >= 12) * (9 if m % 2 else -9)) for m, (d, s) in enumerate(zip(months, season, strict=True))]
    got = forecast.forecast_months(spark.createDataFrame(rows, "loja string, mes date, faturamento double")).orderBy("mes").collect()
    assert [r["previsao"] for r in got if r["loja"] == "up"] == pytest.approx([season[m % 12] + 5 * m for m in range(21, 27)])
    assert [r["previsao"] for r in got if r["loja"] == "flat"][:3] == season[9:12]


def test_tuning_equals_brute_force(spark, data_root, tmp_path):
    path = data_dir(data_root, "sf0.001")
    got = beach.knn_tuning_job(spark, path, str(tmp_path / "k")).orderBy("k").collect()
    rows = beach.split_weather(spark, path).collect()
    train, test = ([r for r in rows if r["conjunto"] == part] for part in ("treino", "teste"))

    def right(queries, k):
        hits = 0
        for q in queries:
            near = sorted(((r["temperatura"] - q["temperatura"]) ** 2 + (r["umidade"] - q["umidade"]) ** 2, r["medicao_id"],
                           r["alvo"]) for r in train if r["medicao_id"] != q["medicao_id"])[:k]
            votes = Counter(label for *_, label in near)
            hits += min(votes, key=lambda label: (-votes[label], label)) == q["alvo"]
        return hits

    assert [r["k"] for r in got] == [k for k in beach.CANDIDATE_KS if k < len(train)]
    assert [r["acertos"] for r in got] == [right(train, r["k"]) for r in got]
    chosen = max(got, key=lambda r: (r["acertos"], -r["k"]))
    assert [r["k"] for r in got if r["escolhido"]] == [chosen["k"]]
    assert chosen["acuracia_teste"] == pytest.approx(right(test, chosen["k"]) / len(test))
    assert not spark.read.parquet(str(tmp_path / "k/new_points")).isEmpty()


def test_daily_totals_count_resent_and_late_records_once(spark, tmp_path):
    # Made-up records: sale 1 is sent again in the second file, sale 3 arrives late, sale 4 has no valid date.
    def land(records):
        rows = [tuple({**dict.fromkeys(RAW_SALES_SCHEMA.names), "venda_id": i, "data_venda": day, "loja": " Loja Sul",
                       "quantidade": 2, "preco_unitario": price}.values()) for i, day, price in records]
        spark.createDataFrame(rows, RAW_SALES_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))

    def run():
        start_store_days_stream(spark, *(str(tmp_path / d) for d in ("in", "out", "check"))).awaitTermination()
        totals = defaultdict(tuple)
        for r in read_store_days(spark, str(tmp_path / "out")).collect():
            totals[r["loja"], r["dia"].day] = (r["vendas"], r["faturamento"])
        return dict(totals)

    land([(1, "2024-01-01", 5.0), (2, "2024-01-02", None)])
    assert run() == {("Loja Sul", 1): (1, 10.0), ("Loja Sul", 2): (1, 0.0)}
    land([(1, "2024-01-01", 5.0), (3, "2024-01-01", 1.5), (4, "sem data", 9.0)])
    assert run() == {("Loja Sul", 1): (2, 13.0), ("Loja Sul", 2): (1, 0.0)}
    assert store_days(spark.read.parquet(str(tmp_path / "in"))).count() == 2
