"""CSV exchange: exact round trips of raw and treated rows, padding and markers included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.operators.cleaning import nan_as_null, strip_dimensions
from vitrine.operators.enrich import treat_sales
from vitrine.schema import RAW_SALES_SCHEMA
from vitrine.sources import csv
from vitrine.sources.tables import read_raw_sales

LOADED = dt.datetime(2025, 1, 2, 3, 4, 5, 678901)

# Made-up raw rows with quotes, commas, line breaks, padding, accents and markers.
ODD_ROWS = [
    (1, "2023-01-15", 'Ana "Bia", Silva', " Loja Sul\t", "Mesa,\nlonga", "Eletrônicos", 2, 10.5,
     float("nan"), " Pix", "São Paulo", "SP", "SUL", LOADED),
    (2, None, "NA", "Loja Norte ", "", "Móveis", None, None, 3.0, "PIX", "x" * 500, None, None, LOADED),
    (2, None, "NA", "Loja Norte ", "", "Móveis", None, None, 3.0, "PIX", "x" * 500, None, None, LOADED),
]


def test_raw_csv_round_trip_keeps_values(spark, tmp_path):
    df = spark.createDataFrame(ODD_ROWS, RAW_SALES_SCHEMA)
    path = str(tmp_path / "raw")
    csv.csv_writer(df).save(path)
    back = csv.read_raw_csv(spark, path).orderBy("venda_id").collect()
    assert len(back) == 3
    first = back[0]
    assert first["cliente"] == 'Ana "Bia", Silva'
    assert first["loja"] == " Loja Sul\t"
    assert first["produto"] == "Mesa,\nlonga"
    assert first["categoria"] == "Eletrônicos"
    assert first["custo_unitario"] is None
    assert first["carregado_em"] == LOADED
    second = back[1]
    assert second["cliente"] is None and second["produto"] is None
    assert second["loja"] == "Loja Norte "
    assert second["cidade"] == "x" * 500


def test_treated_csv_round_trip_is_exact(spark, data_root, tmp_path):
    raw = read_raw_sales(spark, data_dir(data_root, "sf0.001"))
    treated = treat_sales(raw)
    path = str(tmp_path / "treated")
    csv.write_treated_csv(treated, path)
    back = csv.read_treated_csv(spark, path)
    expected = strip_dimensions(treated)
    assert back.columns == expected.columns
    assert back.exceptAll(expected).count() == 0
    assert expected.exceptAll(back).count() == 0


def test_selection_export_has_no_index(spark, data_root, tmp_path):
    raw = read_raw_sales(spark, data_dir(data_root, "sf0.001"))
    selected = strip_dimensions(treat_sales(raw)).where(F.col("loja") == "Loja Sul")
    path = str(tmp_path / "selection")
    csv.write_selection_csv(selected, path)
    back = csv.read_selection_csv(spark, path)
    assert "row_id" not in back.columns
    assert back.exceptAll(selected.drop("row_id")).count() == 0
    assert selected.drop("row_id").exceptAll(back).count() == 0


def test_nan_and_null_prices_are_both_missing(spark):
    df = spark.createDataFrame(ODD_ROWS, RAW_SALES_SCHEMA)
    values = [r["custo_unitario"] for r in nan_as_null(df).orderBy("venda_id").collect()]
    assert values == [None, 3.0, 3.0]
