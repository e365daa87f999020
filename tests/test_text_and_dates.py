"""Text normalisation, date parsing and number formatting on odd values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from vitrine.functions import (
     parse_sale_date, parse_sale_date_strict, strip_space,
    text_or_nan, title_case_words,
)


def _values(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {kind}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_title_case_keeps_hyphenated_names(spark):
    got = _values(spark, ["CENTRO-OESTE", "centro-oeste", "SUL", "nordeste", "são paulo", "d'água", None, ""],
                  title_case_words)
    assert got == ["Centro-Oeste", "Centro-Oeste", "Sul", "Nordeste", "São Paulo", "D'Água", None, ""]


def test_strip_removes_unicode_space_only_at_the_edges(spark):
    got = _values(spark, [" Loja Sul\t", "Loja Sul ", "\n Pix \r\n", "Loja  Sul", None], strip_space)
    assert got == ["Loja Sul", "Loja Sul", "Pix", "Loja  Sul", None]
    assert _values(spark, [None, " x "], text_or_nan) == ["nan", "x"]


def test_lenient_dates(spark):
    texts = ["2023-01-15", "2023-01-15 10:20:30", "2023-02-30", "15/01/2023", " 2023-01-15",
             "2023-01-15\n", "2023-1-5", "", None, "sem data", "2024-02-29 24:00:00"]
    got = _values(spark, texts, parse_sale_date)
    assert got == [dt.datetime(2023, 1, 15), dt.datetime(2023, 1, 15, 10, 20, 30)] + [None] * 9


def test_strict_dates_fail_on_junk(spark):
    df = spark.createDataFrame([("2023-01-15",), (None,), ("??",)], "x string")
    with pytest.raises(PySparkException):
        df.select(parse_sale_date_strict("x")).collect()
    ok = spark.createDataFrame([("2023-01-15",), (None,)], "x string")
    assert [r[0] for r in ok.select(parse_sale_date_strict("x")).collect()] == [dt.datetime(2023, 1, 15), None]
