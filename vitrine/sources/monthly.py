"""The treated sales table as versions of its months, so that a delivery rewrites only the months it touches.

A table folder holds ``rows``, the sales of every version by sale month, and ``months``, which lists what each version
replaced.  The list is written last: until then readers see the table as it was, so a job that fails halfway changes
nothing.  Replaced files stay, which also lets running readers finish; clearing them away is left to the folder's owner.
One job may write at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.enrich import treat_sales
from vitrine.schema import TREATED_SALES_SCHEMA
from vitrine.session import checkpoint_root
from vitrine.sources.tables import SALE_MONTH, write_treated

_SCHEMA = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TREATED_SALES_SCHEMA.fields if f.name != "row_id")
_MONTHS = f"{SALE_MONTH} date, filled boolean, version int"


def _current(spark: SparkSession, path: str) -> list:
    """The latest version of every month: one row per calendar month that ever had sales."""
    return (spark.read.schema(_MONTHS).parquet(f"{path}/months").groupBy(SALE_MONTH)
            .agg(F.max(F.struct("version", "filled")).alias("v")).select(SALE_MONTH, "v.*").collect())


def read_monthly(spark: SparkSession, path: str, months: list | None = None) -> DataFrame:
    """The stored sales with their month column; with ``months``, only theirs (None stands for undated sales)."""
    folders = [f"{path}/rows/version={r['version']}/{SALE_MONTH}={r[SALE_MONTH] or '__HIVE_DEFAULT_PARTITION__'}"
               for r in _current(spark, path) if r["filled"] and (months is None or r[SALE_MONTH] in months)]
    schema = f"{_SCHEMA}, {SALE_MONTH} date"
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, version int").option("basePath", f"{path}/rows").parquet(*folders).drop("version")


def _write_version(rows: DataFrame, path: str, version: int, replaced: list, in_order: bool = False) -> None:
    """Store ``rows`` as the new content of the ``replaced`` months and of all months that they have themselves."""
    spark, folder = rows.sparkSession, f"{path}/rows/version={version}"
    write_treated(rows, folder, in_order=in_order)
    filled = {r[0] for r in spark.read.schema(f"{_SCHEMA}, {SALE_MONTH} date").parquet(folder).select(SALE_MONTH).distinct().collect()}
    listed = [(month, month in filled) for month in filled | set(replaced)]
    (spark.createDataFrame(listed, f"{SALE_MONTH} date, filled boolean").coalesce(1)
     .write.parquet(f"{path}/months/version={version}"))


def create_monthly(treated: DataFrame, path: str, in_order: bool = False) -> None:
    """Store a treated table (without ``row_id``) in the new folder ``path``; ``in_order`` as in :func:`write_treated`."""
    _write_version(treated, path, 0, [None], in_order)  # so that an empty table has a listed month too


def merge_sales(spark: SparkSession, path: str, delivery: DataFrame) -> None:
    """Apply new and corrected raw sales to the stored table at ``path``.

    A delivered sale takes the place of the stored one with its ``venda_id``, wherever its old date had put it; copies in
    the delivery count once.  Of the stored table only ids and months are read, and then the months that lose or gain
    sales.  Applying a delivery again changes nothing.
    """
    checkpoint_root(spark)
    delivered = treat_sales(delivery.dropDuplicates(["venda_id"]), with_row_id=False).checkpoint()
    stored = read_monthly(spark, path)
    month = F.trunc(F.to_date("data_venda"), "month").alias(SALE_MONTH)
    touched = [r[0] for r in stored.join(delivered, "venda_id", "left_semi").select(SALE_MONTH)
               .union(delivered.select(month)).distinct().collect()]  # calendar months
    kept = read_monthly(spark, path, touched).drop(SALE_MONTH).join(delivered, "venda_id", "left_anti")
    latest = max(r["version"] for r in _current(spark, path))
    _write_version(kept.select(delivered.columns).unionByName(delivered), path, latest + 1, touched)
