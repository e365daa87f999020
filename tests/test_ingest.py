"""Type inference for CSV files, and deliveries merged into the stored table month by month."""

from __future__ import annotations

import datetime as dt

from vitrine.operators.enrich import treat_sales
from vitrine.schema import RAW_SALES_SCHEMA
from vitrine.sources import monthly
from vitrine.sources.csv import csv_writer, infer_types, ingest_inferred_csv


def test_narrowest_type_fits_all_values(spark):
    # Made-up values, each column with its expected type.
    columns = {
        "bigint": ["1", "-9223372036854775808", None], "double": ["1", "9223372036854775808", None],
        "double.": ["1.5", "-2e-3", "Infinity"], "timestamp_ntz": ["2024-02-29", "2023-01-01T23:59:59.123456", None],
        "string": ["2024-02-30", "2024-01-01", None], "string 2": [" 12", "1", "2"], "string 3": [None, None, None],
        "string`4": ["1", "2024-01-01", "3"], "string 5": ["12\n", "3", "4"], "string 6": ["1d", "2f", "0x1"]}
    rows = list(zip(*columns.values(), strict=True))
    texts = spark.createDataFrame(rows, ", ".join(f"c{i} string" for i in range(len(columns)))).toDF(*columns).repartition(3)
    got = infer_types(texts).orderBy("posicao").collect()
    assert [r["coluna"] for r in got] == list(columns)
    assert [r["tipo"] for r in got] == [name.split(" ")[0].split("`")[0].rstrip(".") for name in columns]
    assert [r["nao_nulos"] for r in got] == [sum(v is not None for v in values) for values in columns.values()]


def test_inferred_files_load_with_their_types(spark, tmp_path):
    rows = [(1, "a,b\n\"c\"", dt.datetime(2024, 1, 2, 3, 4, 5, 6), 1.5, "NA"), (2, "NULL", None, float("nan"), "7"), (3, "x", None, 1e30, "8")]
    source = spark.createDataFrame(rows, "`an id` long, text string, at timestamp_ntz, price double, n string")
    csv_writer(source.repartition(2)).save(str(tmp_path / "in"))
    types = ingest_inferred_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert [(r["tipo"], r["nao_nulos"]) for r in types.collect()] == [("bigint", 3), ("string", 2), ("timestamp_ntz", 1), ("double", 2), ("bigint", 2)]
    loaded = [tuple(r) for r in spark.read.parquet(str(tmp_path / "out")).orderBy("an id").collect()]
    assert loaded == [(1, rows[0][1], rows[0][2], 1.5, None), (2, None, None, None, 7), (3, "x", None, 1e30, 8)]


def raw_sales(spark, rows):
    """Made-up records of id, date and quantity."""
    return spark.createDataFrame([tuple({**dict.fromkeys(RAW_SALES_SCHEMA.names), "venda_id": i, "data_venda": day, "quantidade": q}.values())
                                  for i, day, q in rows], RAW_SALES_SCHEMA)


def test_delivery_rewrites_only_its_months(spark, tmp_path):
    path = str(tmp_path / "sales")
    monthly.create_monthly(treat_sales(raw_sales(spark, [(1, "2024-01-05", 1), (2, "2024-02-05", 1), (3, "?", 1), (4, "2024-03-05", 1)]),
                                       with_row_id=False), path)
    # Sale 2 moves to January, sale 3 gets its date, sale 5 is new and comes twice.
    delivery = raw_sales(spark, [(2, "2024-01-09", 7), (3, "2024-04-01", 7), (5, None, 7), (5, None, 7)])
    expected = [(1, 1, 1), (2, 1, 7), (3, 4, 7), (4, 3, 1), (5, None, 7)]
    for version in (1, 2):
        monthly.merge_sales(spark, path, delivery)
        got = monthly.read_monthly(spark, path).orderBy("venda_id").collect()
        assert [(r["venda_id"], r["mes_venda"] and r["mes_venda"].month, r["quantidade"]) for r in got] == expected
        rewritten = spark.read.parquet(f"{path}/rows/version={version}").select("mes_venda").distinct().collect()
        assert {r[0] and r[0].month for r in rewritten} == {1, 4, None}
    assert monthly.read_monthly(spark, path, [dt.date(2024, 3, 1)]).count() == 1


def test_first_delivery_to_an_empty_table(spark, tmp_path):
    path = str(tmp_path / "sales")
    monthly.create_monthly(treat_sales(raw_sales(spark, []), with_row_id=False), path)
    assert monthly.read_monthly(spark, path).count() == 0
    monthly.merge_sales(spark, path, raw_sales(spark, [(1, "2024-01-05", 1)]))
    assert monthly.read_monthly(spark, path).count() == 1
