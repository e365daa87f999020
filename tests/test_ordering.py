"""Distributed numbering and positions: many buckets, hot keys and copies."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.operators.cleaning import nan_as_null
from vitrine.operators.ordering import number_rows, plan_ranges
from vitrine.sources.tables import read_raw_sales


def _check_numbering(numbered, key: str):
    """row ids are 0..n-1, unique, and ascending in the key."""
    rows = numbered.select("row_id", key).orderBy("row_id").collect()
    assert [r["row_id"] for r in rows] == list(range(len(rows)))
    keys = [r[key] for r in rows]
    assert keys == sorted(keys)
    return rows


def test_many_buckets_match_a_single_window(spark, data_root):
    raw = read_raw_sales(spark, data_dir(data_root, "sf0.01")).select("venda_id", "cliente", "carregado_em")
    numbered = number_rows(raw, "venda_id", rows_per_bucket=500, max_buckets=128)
    rows = _check_numbering(numbered, "venda_id")
    assert len(rows) == raw.count()
    plain = raw.withColumn("row_id", F.row_number().over(Window.orderBy("venda_id")) - 1)
    expected = {r["row_id"]: r["venda_id"] for r in plain.collect()}
    assert {r["row_id"]: r["venda_id"] for r in rows} == expected


def test_hot_group_of_copies_is_split_and_stays_adjacent(spark):
    # Made-up rows: key 50 holds a third of the table, all identical copies.
    normal = [(k, f"row {k}") for k in range(0, 2000) if k != 50]
    hot = [(50, "hot copy")] * 1000
    df = spark.createDataFrame(normal + hot, "k long, v string").repartition(7)
    plan = plan_ranges(df, "k", rows_per_bucket=200, max_buckets=64)
    assert 50 in plan.hot
    numbered = number_rows(df, "k", rows_per_bucket=200, max_buckets=64)
    rows = numbered.orderBy("row_id").collect()
    assert [r["row_id"] for r in rows] == list(range(2999))
    assert [r["k"] for r in rows] == sorted(r["k"] for r in rows)
    copies = [r["row_id"] for r in rows if r["v"] == "hot copy"]
    assert copies == list(range(50, 1050))


def test_hot_key_with_different_rows_is_still_numbered_exactly(spark):
    # Made-up rows: key 50 holds copies and also two other rows.
    normal = [(k, f"row {k}") for k in range(0, 2000)]
    df = spark.createDataFrame(normal + [(50, "hot copy")] * 1000 + [(50, "other")],
                               "k long, v string").repartition(3)
    rows = number_rows(df, "k", rows_per_bucket=200, max_buckets=64).orderBy("row_id").collect()
    assert [r["row_id"] for r in rows] == list(range(3001))
    assert [r["k"] for r in rows] == sorted(r["k"] for r in rows)
    assert sum(1 for r in rows if r["v"] == "hot copy") == 1000


def test_numbering_does_not_depend_on_partitioning(spark, data_root):
    raw = nan_as_null(read_raw_sales(spark, data_dir(data_root, "sf0.001")))
    a = {r["row_id"]: tuple(r) for r in number_rows(raw, "venda_id").collect()}
    b = {r["row_id"]: tuple(r) for r in number_rows(raw.repartition(5), "venda_id").collect()}
    assert a == b


def test_empty_input_numbers_nothing(spark):
    df = spark.createDataFrame([], "k long, v string")
    assert number_rows(df, "k").count() == 0


def test_fine_buckets_split_each_quantile_range(spark, data_root):
    raw = read_raw_sales(spark, data_dir(data_root, "sf0.01")).select("venda_id", "regiao")
    plan = plan_ranges(raw, "venda_id", rows_per_bucket=50, max_buckets=32)
    assert plan.fine > 1
    sizes = plan.with_bucket(raw, "venda_id", "b").groupBy("b").count().collect()
    assert len(sizes) > 32 * 4
    assert max(r["count"] for r in sizes) < 20 * 50
    numbered = number_rows(raw, "venda_id", rows_per_bucket=50, max_buckets=32)
    _check_numbering(numbered, "venda_id")


def test_double_keys_and_nulls(spark):
    # Made-up keys: doubles with a null, ties and negative values.
    values = [(None,), (-2.5,), (0.0,), (0.0,), (1e9,), (3.25,)] * 40
    df = spark.createDataFrame(values, "k double")
    numbered = number_rows(df, "k", rows_per_bucket=10, max_buckets=16)
    rows = numbered.orderBy("row_id").collect()
    assert [r["row_id"] for r in rows] == list(range(240))
    keys = [r["k"] for r in rows]
    assert keys[:40] == [None] * 40 and keys[40:] == sorted(keys[40:])


def test_exact_quartiles_with_many_buckets_match_numpy(spark):
    import numpy as np
    from vitrine.operators.profile import describe_exact
    # Made-up measures: many repeats of zero, spread values and a few nulls.
    rng = np.random.default_rng(7)
    gross = [float(x) for x in rng.integers(0, 5000, 3000)] + [0.0] * 1500 + [None] * 10
    df = spark.createDataFrame([(g, g, g, g, g) for g in gross],
                               "total_venda double, imposto_pago double, taxa_pagamento_pago double, "
                               "custo_venda double, lucro_venda double")
    got = {r["medida"]: r for r in describe_exact(df, max_buckets=32).collect()}
    values = np.array([g for g in gross if g is not None])
    for name, p in (("q25", 25), ("q50", 50), ("q75", 75)):
        assert got["total_venda"][name] == np.percentile(values, p)
    assert got["lucro_venda"]["count"] == len(values)


def test_numbering_a_selection_matches_filtering_the_numbered_table(spark, data_root):
    raw = nan_as_null(read_raw_sales(spark, data_dir(data_root, "sf0.01")))
    wanted = (F.col("loja") == "Loja Sul") & (F.col("categoria") == "Móveis")
    whole = {r["row_id"]: tuple(r) for r in number_rows(raw, "venda_id").where(wanted).collect()}
    chosen = {r["row_id"]: tuple(r) for r in number_rows(raw, "venda_id", where=wanted).collect()}
    assert chosen == whole and len(chosen) > 100


def test_numbering_a_selection_with_a_hot_group(spark):
    # Made-up rows: key 50 holds a third of the table as identical copies.
    normal = [(k, f"row {k}") for k in range(0, 2000)]
    df = spark.createDataFrame(normal + [(50, "hot copy")] * 1000, "k long, v string").repartition(5)
    wanted = F.col("v").isin("hot copy", "row 1999", "row 3")
    whole = sorted(tuple(r) for r in number_rows(df, "k", rows_per_bucket=200, max_buckets=64)
                   .where(wanted).collect())
    chosen = sorted(tuple(r) for r in number_rows(df, "k", where=wanted, rows_per_bucket=200,
                                                  max_buckets=64).collect())
    assert len(chosen) == 1002 and chosen == whole


def test_rows_differing_only_in_where_a_null_sits_stay_apart(spark):
    # Made-up rows with one key: the same text in different columns, the other column NULL.
    df = spark.createDataFrame([(1, None, "x"), (1, "x", None), (1, "x", None), (0, "a", "b")],
                               "k long, a string, b string")
    keep = F.col("b").isNull()
    chosen = sorted(tuple(r) for r in number_rows(df, "k", where=keep).collect())
    whole = sorted(tuple(r) for r in number_rows(df, "k").where(keep).collect())
    assert chosen == whole and len(chosen) == 2
