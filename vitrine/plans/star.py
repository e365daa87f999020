"""The sales table as a star schema: one fact table, four dimensions and a calendar."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.ordering import null_positions
from vitrine.plans.sales import dashboard_rows
from vitrine.session import checkpoint_root, fresh_folder

# Dimension name, its key and the columns it describes.
DIMENSIONS = {
    "products": ("produto_id", ["produto", "categoria"]),
    "stores": ("loja_id", ["loja"]),
    "places": ("local_id", ["cidade", "estado", "regiao"]),
    "payments": ("pagamento_id", ["forma_pagamento"]),
}
FACT_COLUMNS = ["row_id", "dia", "cliente", *[key for key, _ in DIMENSIONS.values()],
                "quantidade", "total_venda", "custo_venda", "lucro_venda"]


def combination_key(columns: list[str], salt: int) -> Column:
    """A number that stands for the values of ``columns``; NULL counts as a value."""
    values = [F.col(c) for c in columns]
    return F.xxhash64(F.lit(salt), *values, null_positions(values))


def free_salt(combinations: DataFrame, columns: list[str]) -> int:
    """The first salt that gives every combination a key of its own; nearly always 0."""
    return next(salt for salt in count() if combinations.groupBy(combination_key(columns, salt)).count()
                .where("count > 1").isEmpty())


def calendar(facts: DataFrame) -> DataFrame:
    """Every day from the first to the last sale, with its year, month, quarter and ISO weekday (1 is Monday)."""
    days = (facts.agg(F.min("dia").alias("first"), F.max("dia").alias("last")).where(F.col("first").isNotNull())
            .select(F.explode(F.sequence("first", "last")).alias("dia")))
    return days.select("dia", F.year("dia").alias("ano"), F.month("dia").alias("mes"),
                       F.quarter("dia").alias("trimestre"), (F.weekday("dia") + 1).alias("dia_semana"))


def check_keys(facts: DataFrame, dimensions: dict[str, DataFrame]) -> None:
    """Fail if a fact has a key that its dimension lacks."""
    for name, (key, _) in DIMENSIONS.items():
        if not facts.select(key).distinct().join(dimensions[name], key, "left_anti").isEmpty():
            raise ValueError(f"sales refer to missing rows of the dimension {name}")


def star_schema_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """The fact table; ``folder`` gets it as ``facts``, beside its dimensions and the calendar.

    Every distinct combination of a dimension's columns has one key, made from the values themselves, so that facts get
    their keys without looking them up.  By default the folder is a new one under the checkpoint directory.
    """
    checkpoint_root(spark)
    folder = folder or fresh_folder(spark, "star")
    rows, keys, dimensions = dashboard_rows(spark, data_dir), {}, {}
    for name, (key, columns) in DIMENSIONS.items():
        combinations = rows.select(*columns).distinct().checkpoint()
        keys[key] = combination_key(columns, free_salt(combinations, columns))
        combinations.select(keys[key].alias(key), *columns).write.parquet(f"{folder}/{name}")
        dimensions[name] = spark.read.parquet(f"{folder}/{name}")
    (dashboard_rows(spark, data_dir, with_row_id=True).withColumns({"dia": F.to_date("data_venda"), **keys})
     .select(*FACT_COLUMNS).write.parquet(f"{folder}/facts"))
    facts = spark.read.parquet(f"{folder}/facts")
    check_keys(facts, dimensions)
    calendar(facts).write.parquet(f"{folder}/calendar")
    return facts
