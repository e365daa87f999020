"""Mixing text sources to target weights by hash thresholds, without sorting documents.

Each document gets a fixed pseudo-random position from a hash of its id.  A source takes every document some
whole number of times, and once more those below the source's threshold.  Thresholds come from histograms: words
are summed by source and hash bucket, the bucket in which the budget runs out is found, and only that bucket is
split again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.llm.common import materialized, read_table, small_side

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Each histogram splits a bucket into 2 ** BITS; LEVELS of them settle LEVELS * BITS bits of the hash.
BITS, LEVELS = 12, 3


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeat: int = 3) -> DataFrame:
    """Target words of each source.

    ``sizes`` has one row per source: ``source`` and ``source_size``.  Sources in code-point order, null last,
    take the weights in turn and share the total by weight.  A target stops at ``max_repeat`` times its source's
    size and the excess is shared anew by weight.  In order of size per weight, the sources that stop come first;
    the first source that does not stop fixes the words per unit of weight for itself and all after it.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    by_ratio = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before, everything = by_ratio.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    total, weight_sum = F.sum("source_size").over(everything), F.sum("weight").over(everything)
    cap = F.col("source_size") * max_repeat
    left = (total - F.coalesce(F.sum(cap).over(before), F.lit(0))).cast("double")
    rate = left / (weight_sum - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    return (ranked.withColumn("own_rate", rate).withColumn("cap", cap.cast("double"))
            .withColumn("open_rate", F.when(F.col("cap") > F.col("own_rate") * F.col("weight"), F.col("own_rate")))
            .withColumn("rate", F.first("open_rate", ignorenulls=True).over(by_ratio.rowsBetween(
                Window.unboundedPreceding, Window.currentRow)))
            .withColumn("target", F.when(F.col("rate").isNull(), F.col("cap"))
                        .otherwise(F.least("cap", F.col("rate") * F.col("weight"))))
            .select("source", "source_size", "target"))


def _thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """For each source: whole copies of all documents, and the hash below which one more copy is taken."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = (targets.withColumn("copies", whole.cast("long"))
            .withColumn("budget", F.col("target") - F.col("copies") * F.col("source_size"))
            .withColumn("floor", F.lit(0).cast("long")))
    for level in range(LEVELS):
        shift = 63 - BITS * (level + 1)
        # Only documents in the bucket that is still open count from the second level on.
        inside = F.lit(True) if level == 0 else (
            F.shiftright("position", shift + BITS) == F.shiftright("floor", shift + BITS))
        p = small_side(plan.select(F.col("source").alias("s"), "floor"))
        bucket = F.shiftright("position", shift)
        sums = (sized.join(p, sized["source"].eqNullSafe(p["s"])).where(inside)
                .groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words")))
        running = Window.partitionBy("source").orderBy("bucket")
        q = plan.select(F.col("source").alias("s"), "budget")
        crossed = (sums.withColumn("upto", F.sum("words").over(running))
                   .join(small_side(q), F.col("source").eqNullSafe(F.col("s")))
                   .where(F.col("upto") > F.col("budget")).groupBy("source")
                   .agg(F.min(F.struct("bucket", (F.col("upto") - F.col("words")).alias("before"), "words")).alias("b"))
                   .select(F.col("source").alias("s"), "b"))
        left = F.col("budget") - F.col("b.before")
        opened = F.shiftleft(F.col("b.bucket"), shift)
        if level == LEVELS - 1:  # the last bucket joins whole if that comes nearer to the budget
            opened = F.when(left * 2 >= F.col("b.words"), opened + F.lit(1 << shift)).otherwise(opened)
        plan = materialized(
            plan.join(crossed, F.col("source").eqNullSafe(F.col("s")), "left")
            .select("source", "source_size", "target", "copies",
                    F.coalesce(left, F.lit(0.0)).alias("budget"), F.coalesce(opened, F.col("floor")).alias("floor")))
    return plan.select("source", "source_size", "target", "copies", F.col("floor").alias("threshold"))


def _sized(docs: DataFrame) -> DataFrame:
    return materialized(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"),
                                    _position(F.col("doc_id")).alias("position")))


def _position(doc_id: Column) -> Column:
    """A document's fixed place among all, 63 bits."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 1)


def _source_limits(sized: DataFrame, weights: tuple[int, ...], max_repeat: int) -> DataFrame:
    """One row per source: its size, target, whole copies and threshold."""
    targets = materialized(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeat))
    return small_side(_thresholds(sized, targets).withColumnRenamed("source", "s"))


def _repeats(position: Column, max_repeat: int) -> Column:
    extra = (position < F.col("threshold")) & (F.col("copies") < max_repeat)
    return F.col("copies") + extra.cast("long")


def mix_plan(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeat: int = 3) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, source_size, target, repeats``.

    Needs ``doc_id``, ``source`` and ``text``; other columns are ignored.  One row per input row.  Null text has
    size 0, a null source is a source of its own, and rows equal in ``doc_id`` are taken or left together.  An empty
    table gives an empty plan.
    """
    sized = _sized(docs)
    limits = _source_limits(sized, weights, max_repeat)
    return (sized.join(limits, sized["source"].eqNullSafe(limits["s"]))
            .select("doc_id", "source", "size", "source_size", "target",
                    _repeats(F.col("position"), max_repeat).alias("repeats")))


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeat: int = 3) -> DataFrame:
    """The mixed corpus: each document as often as the plan says, with the columns of ``docs``.

    Documents meet only the limits of their source, one row each, so that texts are not shuffled.  Rows without an id
    are taken or left together, as rows equal in ``doc_id`` are.
    """
    limits = _source_limits(_sized(docs), weights, max_repeat)
    times = _repeats(_position(F.col("row.doc_id")), max_repeat).cast("int")
    # As one column, a document's fields clash with no name of the limits.
    return (docs.select(F.struct(*docs.columns).alias("row")).join(limits, F.col("row.source").eqNullSafe(F.col("s")))
            .select(F.explode(F.array_repeat("row", times)).alias("row")).select("row.*"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a 5:2:1 mix of the sources takes from every document."""
    plan = mix_plan(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"))
