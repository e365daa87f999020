"""How text filters interact: what each removes, repeats or alone catches, in every order they could be applied in.

A document is removed by the first filter in an order that it fails.  Its failures are a mask; documents count by mask,
so the number of masks, not of documents, sets the work that follows.  The inverse of an order gives each filter's
position in it.  The step that removes a mask is the least position among the filters it fails: a product of the mask
matrix and the position matrix in which minimum and plus stand for plus and times.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import read_table

#: A: few words.  B: few different words.  C: many capitals.  D: a symbol.  E: a copy of an earlier document.
FILTERS = "ABCDE"
SPACE = re.compile(rb"[\x20\x09-\x0D]")
SYMBOL = re.compile(rb"[#$%&*|]")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Words are counted in stretches of about this many bytes.
STRETCH = 1 << 20
RESULT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def word_counts(data: bytes) -> tuple[int, int]:
    """Number of words and of different words; a word is a run of anything but ASCII white space."""
    n, seen, start = 0, set(), 0
    while start < len(data):
        gap = SPACE.search(data, start + STRETCH)
        end = gap.start() if gap else len(data)
        words = data[start:end].split()
        n += len(words)
        seen.update(words)
        start = end
    return n, len(seen)


def text_failures(text: str) -> int:
    """The filters A to D that a text fails, as bits 0 to 3."""
    data = text.encode()
    n, distinct = word_counts(data)
    capitals = len(data) - len(data.translate(None, CAPITALS))
    failed = (n < 50, 100 * distinct < 65 * n, 100 * capitals > 5 * len(text), SYMBOL.search(data) is not None)
    return sum(bit << i for i, bit in enumerate(failed))


def failures(docs: DataFrame) -> DataFrame:
    """``doc_id, source, fails``: for every row, the filters it fails as a bit mask, A being bit 0.

    A null text counts as empty.  A row fails E if a row with the same text and a smaller id exists; a missing id counts
    as the largest.  Rows that share both text and id are judged alike.  Extra columns are left out.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            digests = pa.array([hashlib.sha256(t.encode()).digest() for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], digests, pa.array(map(text_failures, texts), pa.int32())],
                                             ["doc_id", "source", "digest", "fails"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    judged = texts.mapInArrow(judge, "doc_id long, source string, digest binary, fails int")
    # A text's copies meet only as partial minima; the join is by text and id, which spreads them.
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("first_id")).withColumnRenamed("digest", "first_digest")
    is_first = (F.col("digest") == F.col("first_digest")) & F.col("doc_id").eqNullSafe(F.col("first_id"))
    copy = F.when(F.col("first_digest").isNull(), 1 << FILTERS.index("E")).otherwise(0)
    return judged.join(first, is_first, "left").select("doc_id", "source", (F.col("fails") + copy).alias("fails"))


def interactions(counted: pd.DataFrame, filters: str = FILTERS) -> pd.DataFrame:
    """One row per order and step from one part's ``fails, good, toxic, count``."""
    fails = counted["fails"].to_numpy()[:, None] >> np.arange(len(filters)) & 1
    orders = np.array(list(permutations(range(len(filters)))))
    position = np.argsort(orders, axis=1)
    never = len(filters)
    step = np.where(fails == 1, 0, never)[:, None, :] + position[None, :, :]
    step = np.minimum(step.min(axis=2), never)

    def removed(weight: np.ndarray) -> np.ndarray:
        """Weight that each order removes at each step."""
        total = np.zeros((len(orders), never + 1), np.int64)
        np.add.at(total, (np.arange(len(orders)), step), weight[:, None])
        return total[:, :never]

    count = counted["count"].to_numpy()
    gone = removed(count)
    alone = count @ (fails * (fails.sum(axis=1) == 1)[:, None])
    shapley = np.take_along_axis(gone, position, axis=1).sum(axis=0)
    return pd.DataFrame({
        "filter_order": np.repeat(["".join(filters[f] for f in order) for order in orders], never),
        "step": np.tile(np.arange(1, never + 1, dtype=np.int32), len(orders)),
        "kept": (count.sum() - gone.cumsum(axis=1)).ravel(), "removed": gone.ravel(),
        "redundant": ((count @ fails)[orders] - gone).ravel(), "unique_fails": alone[orders].ravel(),
        "good_lost": removed(count * counted["good"].to_numpy()).ravel(),
        "toxic_lost": removed(count * counted["toxic"].to_numpy()).ravel(), "shapley": shapley[orders].ravel()})


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each source, order of the filters and step in it: what that step keeps and removes.

    ``removed`` fail the step's filter first, ``redundant`` fail it but were gone before, ``unique_fails`` fail no other.
    ``good_lost`` and ``toxic_lost`` are the removed documents with ``quality`` 1 or ``toxic`` 1 in ``labels``; of several
    labels of one id, a 1 counts.  ``shapley`` is the filter's removed documents summed over all orders.  A null source
    is the part ``''``.  No documents give no rows.
    """
    one = lambda c: F.max(F.coalesce(F.col(c) == 1, F.lit(False)).cast("int"))
    marks = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(one("quality").alias("good"), one("toxic").alias("toxic"))
    counted = (failures(docs).join(marks, F.col("doc_id") == F.col("labelled_id"), "left")
               .groupBy(F.coalesce("source", F.lit("")).alias("part"), "fails", F.coalesce("good", F.lit(0)).alias("good"),
                        F.coalesce("toxic", F.lit(0)).alias("toxic")).count())
    # A part has at most 32 masks times 4 labels.
    return counted.groupBy("part").applyInPandas(
        lambda key, rows: interactions(rows).assign(part=key[0])[[c.split()[0] for c in RESULT.split(", ")]], RESULT)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents by source."""
    return audit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
