"""Parquet tables of a data folder, read with their fixed schemas.

Each reader selects and casts the known columns by name, so the scan reads
only what the job uses (column pruning reaches the Parquet reader) and a
column added upstream cannot change a job's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.schema import RAW_SALES_SCHEMA, SHEET_SCHEMA, WEATHER_QUERY_SCHEMA, WEATHER_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; with a schema, select and cast its columns."""
    df = spark.read.parquet(table_path(data_dir, name))
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales records (``vendas_brutas``) exactly as loaded, NaN included."""
    return read_table(spark, data_dir, "vendas_brutas", RAW_SALES_SCHEMA)


def read_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly sales sheet per store (``vendas_loja_mes``)."""
    return read_table(spark, data_dir, "vendas_loja_mes", SHEET_SCHEMA)


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled beach-weather measurements (``clima_praia``)."""
    return read_table(spark, data_dir, "clima_praia", WEATHER_SCHEMA)


def read_weather_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """New weather points to classify (``clima_consulta``)."""
    return read_table(spark, data_dir, "clima_consulta", WEATHER_QUERY_SCHEMA)


# Partition column of the stored treated table: first day of the sale month.
SALE_MONTH = "mes_venda"


def write_treated(treated: DataFrame, path: str, mode: str = "errorifexists", in_order: bool = False) -> None:
    """Store the treated table as Parquet partitioned by sale month.

    Rows are clustered by month before writing, so each task writes few
    files, and adaptive execution splits a month that is large for one task;
    rows without a valid date go to their own partition.  Date
    filters on the stored table then prune whole months, and equality
    filters on the dimensions are pushed into the Parquet scan.

    Rows that come ``in_order`` of their ids are written where they are: ids follow the order of loading, so sales of a
    month are mostly together already, and moving the whole table once more would save few files.
    """
    rows = treated.withColumn(SALE_MONTH, F.trunc(F.to_date("data_venda"), "month"))
    ((rows if in_order else rows.hint("rebalance", SALE_MONTH))
     .write.mode(mode).partitionBy(SALE_MONTH).parquet(path))


def read_treated(spark: SparkSession, path: str) -> DataFrame:
    """Read a treated table stored by :func:`write_treated` (with its month column)."""
    return spark.read.parquet(path)


def write_page(tables: dict[str, DataFrame], folder: str) -> None:
    """Write each table of a page as Parquet under its name in ``folder``."""
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}")


def month_range(start, end):
    """Partition predicate for sale months touching [start, end] (dates or 'yyyy-MM-dd' text)."""
    return ((F.col(SALE_MONTH) >= F.trunc(F.lit(str(start)[:10]).cast("date"), "month"))
            & (F.col(SALE_MONTH) <= F.trunc(F.lit(str(end)[:10]).cast("date"), "month")))
