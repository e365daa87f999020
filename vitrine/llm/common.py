"""Helpers that several corpus operators share: reading, materialising, bounded sampling, checked joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.session import checkpoint_root

#: A side with at most this many rows may be broadcast; larger sides are joined by a shuffle.
BROADCAST_ROWS = 50_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def materialized(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder, so that later steps do not redo them."""
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if a count shows that it is small; otherwise as it is.

    ``df`` should be materialised or cheap, since it is counted.  At most ``rows + 1`` rows are looked at.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def crc_remainder(column: str, divisor: int) -> Column:
    """crc32 of the column's text, modulo ``divisor``: a fixed way to hold rows out."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def labelled_sample(docs: DataFrame, id_col: str, text_col: str, label_col: str, per_label: int,
                    max_chars: int) -> list[tuple[str, object]]:
    """At most ``per_label`` (text, label) rows of each label, chosen by a hash of the id.

    Only rows with text, a label and at most ``max_chars`` characters take part, so the sample holds at most
    ``labels * per_label * max_chars`` characters.  The ids are picked first; texts are read for those alone.
    """
    usable = docs.where(F.col(text_col).isNotNull() & F.col(label_col).isNotNull()
                        & (F.length(text_col) <= max_chars))
    hashed = usable.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.xxhash64(id_col).alias("h"))
    # A frequent label is first thinned to about twice what is needed, so that few of its rows meet in one task.
    totals = materialized(hashed.groupBy(F.col("label").alias("l")).count())
    share = F.lit(2.0 * per_label + 50) / F.col("count")
    near = hashed.join(small_side(totals), F.col("label") == F.col("l")).where(F.col("h") / 2.0 ** 63 <= 2 * share - 1)
    order = Window.partitionBy("label").orderBy("h", "id")
    picked = near.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_label).select("id").distinct()
    rows = (usable.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("label"))
            .join(small_side(materialized(picked)), "id", "left_semi").orderBy("id", "text", "label").collect())
    return [(r["text"], r["label"]) for r in rows]
