"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Close fingerprints are found with anchors from a covering code.  A fingerprint's 64 bits are cut in two halves; two
fingerprints that differ in at most 3 bits differ in at most 1 bit of one half.  On 31 bits of each half the anchors
are the code words of a Hamming code, which lie within 1 bit of every point.  Each fingerprint goes to all anchors
within 1 + 1 bits, so that two close fingerprints always share the anchor nearest to either, and only fingerprints
at a common anchor are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import materialized, read_table
from vitrine.llm.components import connected_components

CODE_BITS, COVERING_RADIUS = 31, 1
#: The parity checks: check i covers the positions (from 1) whose number has bit i set.
CHECKS = [sum(1 << (p - 1) for p in range(1, CODE_BITS + 1) if p >> i & 1) for i in range(5)]
SHINGLE_STRETCH = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of a text's word shingles, repeats included; 0 for a text without words.

    A-Z are lower-cased and words end at ASCII white space.  A text of fewer words is one shingle.  A bit is set if
    over half of the shingles' XXH64 hashes (seed 42) have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(len(words) - shingle + 1, 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, SHINGLE_STRETCH):
        stretch = (words[start + k: start + k + SHINGLE_STRETCH] for k in range(shingle))
        runs = zip(*stretch) if len(words) >= shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """The fingerprint of a text column as a signed 64-bit number."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return of(text)


def _flips(radius: int) -> list[list[int]]:
    """For each syndrome, the bit patterns of at most ``radius`` bits that lead from such a point to a code word."""
    found: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for weight in range(radius + 1):
        for places in combinations(range(1, CODE_BITS + 1), weight):
            syndrome = 0
            for p in places:
                syndrome ^= p
            found[syndrome].append(sum(1 << (p - 1) for p in places))
    return found


def anchor_members(points: DataFrame, max_bits: int = 3) -> DataFrame:
    """``half, anchor, near, fp``: every distinct fingerprint at every anchor it has to be compared at.

    ``near`` is true at the anchor within the covering radius.
    """
    radius = COVERING_RADIUS + max_bits // 2
    flips = F.array(*(F.array(*map(F.lit, x)) for x in _flips(radius)))
    half = F.explode(F.array(*(F.struct(F.lit(i).alias("half"), F.expr(
        f"shiftrightunsigned(fp, {32 * i}) & {(1 << CODE_BITS) - 1}L").alias("bits")) for i in (0, 1)))).alias("h")
    syndrome = sum(((F.bit_count(F.col("h.bits").bitwiseAND(F.lit(c))) % 2) * (1 << i) for i, c in enumerate(CHECKS)),
                   F.lit(0))
    return (points.select("fp", half).withColumn("flip", F.explode(F.element_at(flips, (syndrome + 1).cast("int"))))
            .select("h.half", F.col("h.bits").bitwiseXOR(F.col("flip")).alias("anchor"),
                    (F.bit_count("flip") <= COVERING_RADIUS).alias("near"), "fp"))


class _Cell:
    """Links at one anchor: the near fingerprints are kept, all others pass by once."""

    def __init__(self, max_bits: int) -> None:
        self.max_bits, self.near, self.group = max_bits, np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def links(self, fps: np.ndarray, near: np.ndarray) -> list[tuple[int, int]]:
        """Enough links to connect what is close here: one for each new point and for each two groups that meet."""
        if near.any():
            self.near = np.concatenate([self.near, fps[near]])
            self.group = np.concatenate([self.group, np.arange(len(self.group), len(self.near))])
        found = []
        for fp in fps if len(self.near) else ():
            close = np.flatnonzero(np.bitwise_count(self.near ^ fp) <= self.max_bits)
            if len(close):
                groups, first = np.unique(self.group[close], return_index=True)
                if len(groups) > 1:
                    self.group[np.isin(self.group, groups)] = groups[0]
                found += [(int(fp), int(self.near[close[i]])) for i in first]
        return [(a, b) for a, b in found if a != b]


def _scan_anchors(max_bits: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, cell, waiting = None, None, None
        for batch in batches:
            half, anchor, near, fp = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            keys, fp = anchor * 2 + half, fp.view(np.uint64)
            starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
            ends, found = np.append(starts[1:], len(keys)), []
            # Most anchors have a single fingerprint: only shared ones, and those at the batch's edges, need a look.
            shared = (ends - starts > 1) & near[starts]
            for i in np.flatnonzero(shared | (starts == 0) | (ends == len(keys))):
                a, b = starts[i], ends[i]
                if keys[a] != key:
                    key, cell = keys[a], _Cell(max_bits)
                found += cell.links(fp[a:b], near[a:b])
            pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], ["u", "v"])

    return scan


def close_fingerprints(points: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``u, v`` between distinct fingerprints (column ``fp``) that connect all that differ in few bits.

    Two fingerprints within ``max_bits`` (0 to 3) are linked directly or through others; no link joins two that
    differ in more.  At each anchor the near fingerprints come first and stay in memory, 16 bytes each; the others
    stream past them.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must lie between 0 and 3")
    members = anchor_members(points, max_bits).repartition(F.col("half"), F.col("anchor"))
    return members.sortWithinPartitions("anchor", "half", F.desc("near")).mapInArrow(
        _scan_anchors(max_bits), "u long, v long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs`` (needs ``doc_id`` and ``text``).

    ``component_id`` is the smallest id that can be reached over close fingerprints.  Copies share a fingerprint and
    are compared once.  Null and empty texts have fingerprint 0 and are linked like any other; rows without an id are
    linked but never name a group, so a group of such rows alone has none.
    """
    prints = materialized(docs.select("doc_id", fingerprints(F.col("text"), shingle).alias("fp")))
    points = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = connected_components(close_fingerprints(points, max_bits))
    grouped = materialized(points.join(roots, points["fp"] == roots["node"], "left")
                           .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    names = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = materialized(grouped.join(names, "root").select(F.col("fp").alias("p"), "component_id"))
    return prints.join(classes, F.col("fp") == F.col("p"), "left").select("doc_id", "fp", "component_id")


def one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest id.

    Rows without an id all stay, and so do different texts that share a kept id.
    """
    kept = near_duplicate_groups(docs, shingle, max_bits).where(F.col("doc_id") == F.col("component_id"))
    named = docs.join(kept.select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return named.select(docs.columns).unionByName(docs.where(F.col("doc_id").isNull()))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: 3-word shingles, at most 3 bits apart."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
