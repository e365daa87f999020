"""Dashboard row selections: optional equality, inclusive midnight ranges, and their AND.

Each filter is a plain ``where`` on the treated rows.  Omitted choices add
no predicate at all, so Catalyst sees only the predicates that matter; on a
stored treated table the date range and the equalities reach the Parquet
scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Choice values that mean "no filter" in the store and category selectors.
ALL_CHOICES = ("Todas", "Todos")


def midnight(day) -> Column:
    """A timestamp_ntz literal at 00:00 of a date (a ``date`` or 'yyyy-MM-dd' text)."""
    day = dt.date.fromisoformat(str(day)[:10])
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def equals_choice(column: str, value: str | None) -> Column | None:
    """``column = value`` or None when the choice is empty or means 'all'."""
    if value is None or value in ALL_CHOICES:
        return None
    return F.col(column) == F.lit(value)


def between_midnights(column: str, start, end) -> Column | None:
    """start 00:00 <= column <= end 00:00; None unless both ends are given."""
    if start is None or end is None:
        return None
    return (F.col(column) >= midnight(start)) & (F.col(column) <= midnight(end))


def where_all(df: DataFrame, predicates) -> DataFrame:
    """AND of the given predicates; None entries are skipped."""
    kept = [p for p in predicates if p is not None]
    return df.where(reduce(lambda a, b: a & b, kept)) if kept else df


def selection_predicate(categoria=None, loja=None, regiao=None, start=None, end=None) -> Column:
    """The filters-page predicate: optional category, store, region and period."""
    kept = [p for p in (equals_choice("categoria", categoria), equals_choice("loja", loja),
                        equals_choice("regiao", regiao),
                        between_midnights("data_venda", start, end)) if p is not None]
    return reduce(lambda a, b: a & b, kept) if kept else F.lit(True)


def filter_optional_equals(df: DataFrame, column: str, value: str | None) -> DataFrame:
    return where_all(df, [equals_choice(column, value)])


def filter_date_range(df: DataFrame, start, end, column: str = "data_venda") -> DataFrame:
    return where_all(df, [between_midnights(column, start, end)])


def filter_multi(df: DataFrame, categoria=None, loja=None, regiao=None,
                 start=None, end=None) -> DataFrame:
    return where_all(df, [equals_choice("categoria", categoria), equals_choice("loja", loja),
                          equals_choice("regiao", regiao),
                          between_midnights("data_venda", start, end)])


def start_category_predicate(rows: DataFrame, start, categoria: str | None = None) -> Column:
    """From ``start`` midnight to midnight of the latest sale date in ``rows``, optionally one category.

    The end bound is a scalar subquery over ``rows``, evaluated once inside
    the plan, not on the driver.
    """
    latest = rows.select(F.to_date(F.max("data_venda")).cast("timestamp_ntz").alias("fim")).scalar()
    kept = [F.col("data_venda") >= midnight(start), F.col("data_venda") <= latest,
            equals_choice("categoria", categoria)]
    return reduce(lambda a, b: a & b, [p for p in kept if p is not None])


def filter_start_category(df: DataFrame, start, categoria: str | None = None,
                          bounds_from: DataFrame | None = None) -> DataFrame:
    """Rows from ``start`` to the latest sale date (of ``bounds_from``, default ``df``)."""
    return df.where(start_category_predicate(df if bounds_from is None else bounds_from, start, categoria))
