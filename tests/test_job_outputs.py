"""What the jobs leave in their folders, and the rules that keep every row and amount."""

from __future__ import annotations

import datetime as dt
import os
import time

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.functions.money import money_sum
from vitrine.operators import knn, metrics
from vitrine.operators.ordering import number_rows
from vitrine.plans import beach, dashboard, files, profile, sales, sheet
from vitrine.sources import csv
from vitrine.sources.tables import read_treated, write_treated


def same(got, expected) -> bool:
    return got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


@pytest.fixture(scope="module")
def small(data_root):
    return data_dir(data_root, "sf0.001")


def test_money_sum_keeps_large_amounts_and_fails_beyond_cents(spark):
    total = lambda *x: spark.createDataFrame([(v,) for v in x], "v double").agg(money_sum("v")).first()[0]
    assert total(9e15, 1.0) == pytest.approx(9e15 + 1)
    assert total(float("nan"), None, 2.5) == 2.5
    with pytest.raises(PySparkException):
        total(2e17, 1.0)


def test_etl_job_stores_the_treated_table(spark, small, tmp_path):
    got = sales.sales_etl_job(spark, small, str(tmp_path / "t"))
    assert same(read_treated(spark, str(tmp_path / "t")).select(got.columns), sales.treated_sales(spark, small, with_row_id=True))


@pytest.mark.parametrize("job, table, expected", [
    (profile.sales_profile_job, "duplicates", profile.duplicate_row_count),
    (profile.sales_profile_job, "statistics", profile.describe_numeric),
    (profile.sales_profile_job, "preview", profile.preview_head),
    (dashboard.dashboard_overview_job, "monthly", dashboard.monthly_revenue),
    (dashboard.dashboard_overview_job, "top_products", dashboard.top_products_gross),
    (dashboard.dashboard_overview_job, "by_product", dashboard.revenue_by_product),
    (dashboard.dashboard_overview_job, "payments", dashboard.payment_revenue_share),
    (dashboard.dashboard_overview_job, "products", dashboard.product_summary_report),
    (files.dashboard_filters_job, "detail", dashboard.report_detail),
    (sheet.store_sheet_job, "rows", sheet.sheet_store_rows),
    (sheet.store_sheet_job, "totals", sheet.revenue_by_store_sheet),
    (beach.beach_knn_job, "new_points", beach.knn_score_new),
])
def test_jobs_write_their_tables(spark, small, tmp_path_factory, job, table, expected, _made={}):
    if job not in _made:
        _made[job] = str(tmp_path_factory.mktemp("job") / "out")
        job(spark, small, _made[job])
    assert same(spark.read.parquet(f"{_made[job]}/{table}"), expected(spark, small))


def test_csv_keeps_empty_text_apart_from_null_and_dates_in_any_zone(spark, small, tmp_path):
    rows = sales.treated_sales(spark, small, with_row_id=True).limit(4).withColumns({
        "cliente": F.when(F.col("row_id") % 2 == 0, ""), "produto": F.lit(""),
        "data_venda": F.lit("2024-03-10 02:30:00").cast("timestamp_ntz")})
    expected = rows.collect()
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        csv.write_treated_csv(spark.createDataFrame(expected, rows.schema), str(tmp_path / "csv"))
        got = csv.read_treated_csv(spark, str(tmp_path / "csv")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {r["data_venda"] for r in got} == {dt.datetime(2024, 3, 10, 2, 30)}
    assert {(r["row_id"], r["cliente"], r["produto"]) for r in got} == {(r["row_id"], r["cliente"], "") for r in expected}


def test_one_csv_file_is_read_by_several_tasks(spark, small, tmp_path):
    source = sales.read_raw_sales(spark, small)
    csv.csv_writer(source.coalesce(1)).save(str(tmp_path / "csv"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
        split = csv.read_raw_csv(spark, str(tmp_path / "csv"), multi_line=False)
        assert split.rdd.getNumPartitions() > 1 and split.count() == source.count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_large_month_is_written_by_several_tasks(spark, small, tmp_path):
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(key, "4k")
    try:
        write_treated(sales.treated_sales(spark, small).repartition(4), str(tmp_path / "t"))
    finally:
        spark.conf.unset(key)
    month = tmp_path / "t" / "mes_venda=2024-11-01"
    assert len([f for f in os.listdir(month) if f.endswith(".parquet")]) > 1


def test_different_copies_under_one_key_stay_together(spark):
    rows = spark.range(4000).select(F.lit(7).cast("long").alias("k"), F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("v"))
    rows = rows.unionByName(spark.range(50).select(F.col("id").alias("k"), F.lit("c").alias("v")))
    got = [r["v"] for r in number_rows(rows, "k", rows_per_bucket=300, max_buckets=16).orderBy("row_id").collect()]
    changes = sum(a != b for a, b in zip(got, got[1:], strict=False))
    assert len(got) == 4050 and changes <= 4


def test_products_are_ranked_without_a_single_task(spark, small):
    ranked = metrics.revenue_by_product(sales.dashboard_rows(spark, small))
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    # Only the totals of the buckets (column _b), whose number is bounded, meet in one task.
    assert all("HashAggregate(keys=[_b" in rest[:200] for rest in plan.split("Exchange SinglePartition")[1:])
    rows = ranked.collect()
    assert [r["posicao"] for r in rows] == list(range(1, len(rows) + 1))
    assert [(-r["faturamento"], r["produto"]) for r in rows] == sorted((-r["faturamento"], r["produto"]) for r in rows)


def test_fees_count_the_gross_they_were_charged_on(spark):
    # Made-up rows: one fee, one unknown method, one padded method.
    rows = spark.createDataFrame([("L", "Boleto", 2.5, 100.0), ("L", "Boleto", None, 50.0), ("L", " Pix", None, 10.0)],
                                 "loja string, forma_pagamento string, taxa_pagamento_pago double, total_venda double")
    got = {r["forma_pagamento"]: (r["faturamento"], r["sem_taxa"]) for r in metrics.fees_by_store(rows).collect()}
    assert got == {"Boleto": (100.0, 1), " Pix": (0.0, 1)}


def test_far_points_find_their_neighbours_quickly(spark):
    train = spark.range(2000).select(F.col("id").alias("medicao_id"), (F.col("id") % 35 + 8).alias("temperatura"),
                                     (F.col("id") * 7 % 86 + 15).alias("umidade"), (F.col("id") % 2).cast("int").alias("alvo"))
    points = [(20, 50), (2000, 50), (-900, 4000)]
    queries = spark.createDataFrame(points, "temperatura long, umidade long")
    began = time.time()
    got = knn.nearest_neighbours(train, queries).collect()
    assert time.time() - began < 60
    rows = train.collect()
    for t, u in points:
        best = sorted(((r["temperatura"] - t) ** 2 + (r["umidade"] - u) ** 2, r["medicao_id"]) for r in rows)[:3]
        assert sorted(r["vizinho"] for r in got if (r["_q0"], r["_q1"]) == (t, u)) == sorted(i for _, i in best)
