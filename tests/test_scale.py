"""What travels between tasks, and how much one task has to take, stays small on large tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.test_ingest import raw_sales
from vitrine.functions.text import known_spelling, title_case_words
from vitrine.operators import metrics, profile
from vitrine.operators.enrich import treat_sales
from vitrine.plans import star
from vitrine.sources import csv, monthly, tables
from vitrine.streaming.store_days import read_store_days, start_store_days_stream


def plan_of(df) -> str:
    return df._jdf.queryExecution().toString()


def files_of(folder, pattern: str) -> list:
    return list(folder.glob(pattern))


def test_copies_are_counted_without_moving_text(spark):
    # Made-up rows: two copies with NaN, and texts that only differ in the column that lacks them.
    rows = [("a", None, float("nan")), ("a", None, float("nan")), (None, "a", 0.0), ("a", None, 0.0), (None, "a", -0.0), ("", "a", 0.0)]
    got = profile.duplicate_row_count(spark.createDataFrame(rows, "`x.y` string, z string, n double"))
    assert tuple(got.first()) == (2, 6)
    assert all("_h1" in line for line in plan_of(got).splitlines() if "Exchange hashpartitioning" in line)


def test_csv_files_have_a_bounded_number_of_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 10)
    csv.csv_writer(spark.range(35).coalesce(1)).save(str(tmp_path / "c"))
    assert len(files_of(tmp_path, "c/*.csv")) == 4
    assert csv.read_csv(spark, str(tmp_path / "c"), spark.range(1).schema).distinct().count() == 35


def test_text_is_folded_once_for_all_spellings(spark):
    names = ["Boleto", "Pix", "Crédito", "Débito"]
    rows = spark.createDataFrame([("PIX",), ("Boleto",), ("credito",), ("x",), (None,)], "t string").coalesce(1)
    got = rows.select(known_spelling("t", names).alias("t"))
    assert [r[0] for r in got.collect()] == ["Pix", "Boleto", "Crédito", "x", None]
    assert got._jdf.queryExecution().optimizedPlan().toString().count("translate(") <= 1


def test_facts_get_their_keys_from_their_values(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("a", "a"), (None, None), ("", None)], "x string, y string")
    assert rows.select(star.combination_key(["x", "y"], 0)).distinct().count() == 5
    assert star.free_salt(rows, ["x", "y"]) == 0


def test_cube_tells_missing_values_from_all(spark):
    # Made-up sales of two customers, one of them in two stores.
    rows = spark.createDataFrame([(None, "L", "c", "Ana"), (None, "M", "c", "Ana"), ("S", "L", "c", "Bia"), ("S", "L", "c", None)],
                                 "regiao string, loja string, categoria string, cliente string")
    got = metrics.sales_totals_cube(rows.withColumns({"total_venda": F.lit(2.0), "lucro_venda": F.lit(1.0)}))
    by_region = [tuple(r)[3:] for r in got.where("regiao is null and loja is null and categoria is null").orderBy("vendas").collect()]
    assert by_region == [(2, 4.0, 2.0, 50.0, 1), (4, 8.0, 4.0, 50.0, 2)]
    assert "hashpartitioning(cliente" in plan_of(got)


def test_rows_in_order_are_written_where_they_are(spark, tmp_path):
    day = dt.date(2024, 1, 5).isoformat()
    treated = treat_sales(raw_sales(spark, [(i, day, 1) for i in range(40)]), with_row_id=False).repartition(4)
    tables.write_treated(treated, str(tmp_path / "t"), in_order=True)
    monthly.create_monthly(treated, str(tmp_path / "m"), in_order=True)
    assert len(files_of(tmp_path, "t/mes_venda=2024-01-01/*.parquet")) == 4
    assert monthly.read_monthly(spark, str(tmp_path / "m")).count() == 40


def test_treated_csv_is_packed(spark, tmp_path):
    treated = treat_sales(raw_sales(spark, [(1, "2024-01-05", 1)]), with_row_id=True)
    csv.write_treated_csv(treated, str(tmp_path / "c"))
    assert files_of(tmp_path, "c/*.csv.gz") and csv.read_treated_csv(spark, str(tmp_path / "c")).first()["venda_id"] == 1


def test_stream_keeps_counted_sales_out_of_memory(spark, tmp_path):
    # Made-up sales; the second file sends half of them again, and one without an id in both.
    folders = [str(tmp_path / name) for name in ("in", "out", "check")]
    for first in (0, 10):
        rows = [(i, "2024-01-05", 1) for i in [None, *range(first, first + 20)]]
        raw_sales(spark, rows).write.mode("append").parquet(folders[0])
        stream = start_store_days_stream(spark, *folders)
        stream.awaitTermination()
        assert not any(p.stateOperators for p in stream.recentProgress)
    assert [r["vendas"] for r in read_store_days(spark, folders[1]).collect()] == [31]


def test_quartiles_move_few_values(spark, tmp_path, monkeypatch):
    spark.range(5000).selectExpr("double(id * 7 % 5000) as v").write.parquet(str(tmp_path / "v"))
    moved = []
    place = profile.with_start_positions
    monkeypatch.setattr(profile, "with_start_positions", lambda df, *a, **k: moved.append(df.count()) or place(df, *a, **k))
    got = profile.describe_exact(spark.read.parquet(str(tmp_path / "v")), ["v"]).first()
    assert (got["q25"], got["q50"], got["q75"]) == (1249.75, 2499.5, 3749.25)
    assert 0 < moved[0] < 500


def test_text_in_title_case_is_not_split(spark):
    texts = ["Sul", "Centro-Oeste", "CENTRO-OESTE", "sul", "Sul\n", "São Paulo", "SulA", "Rio De Janeiro", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1)
    got = rows.select(title_case_words("t").alias("t"))
    assert [r[0] for r in got.collect()] == ["Sul", "Centro-Oeste", "Centro-Oeste", "Sul", "Sul\n", "São Paulo", "Sula",
                                             "Rio De Janeiro", "", None]
    assert "CASE WHEN RLIKE(" in got._jdf.queryExecution().optimizedPlan().toString()
