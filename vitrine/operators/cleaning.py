"""Cleaning of raw sales: types, NaN, dates, region case, dashboard trimming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.dates import parse_sale_date, parse_sale_date_strict
from vitrine.functions.money import nan_to_null
from vitrine.functions.text import text_or_nan, title_case_words
from vitrine.schema import DASHBOARD_DIMENSIONS, RAW_MONEY_COLUMNS, TEXT_COLUMNS


def cast_text_columns(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Cast the text columns to string; NULL stays NULL."""
    return df.withColumns({c: F.col(c).cast("string") for c in columns if c in df.columns})


def nan_as_null(df: DataFrame, columns: Sequence[str] = RAW_MONEY_COLUMNS) -> DataFrame:
    """Read NaN in the money columns as a missing value."""
    return df.withColumns({c: nan_to_null(c) for c in columns if c in df.columns})


def parse_dates_lenient(df: DataFrame, column: str = "data_venda") -> DataFrame:
    """Parse the sale date; text that is not a valid date becomes NULL and the row stays."""
    return df.withColumn(column, parse_sale_date(column))


def parse_dates_strict(df: DataFrame, column: str = "data_venda") -> DataFrame:
    """Parse the sale date; any non-null text that is not a valid date fails the job."""
    return df.withColumn(column, parse_sale_date_strict(column))


def title_case_region(df: DataFrame, column: str = "regiao") -> DataFrame:
    """Merge case variants of the region ('SUL', 'sul' -> 'Sul'; 'CENTRO-OESTE' -> 'Centro-Oeste')."""
    return df.withColumn(column, title_case_words(column))


def strip_dimensions(df: DataFrame, columns: Sequence[str] = DASHBOARD_DIMENSIONS) -> DataFrame:
    """Trim surrounding Unicode white space of the dashboard dimensions; NULL reads 'nan'.

    This runs after the ETL, so ' Pix' is shown as 'Pix' although its fee,
    computed on the untrimmed text, stays NULL.
    """
    return df.withColumns({c: text_or_nan(c) for c in columns})
