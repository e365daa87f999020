"""Exact nearest vectors by inner product, reading sorted lists without random access.

Each component of a block of candidates has a list sorted by value.  A query reads all lists from their better end at
once.  What it has read bounds every candidate's score from below and above: an unread value is no better than the last
one read of its list, and the unread parts of both vectors add no more than the product of their lengths.  Reading stops
when few candidates can still be among the best; their scores are then resolved exactly.  The best scores of earlier
blocks count too, so later blocks are read less far.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitrine.llm.common import materialized, read_table

#: Rows of each side that meet in one task.
ROWS_PER_TASK = 16384
#: Length of the sorted lists, and the queries that read them at once.
LIST_LENGTH, QUERIES_AT_ONCE = 4096, 256
#: Shares of the lists after which the bounds are looked at.
DEPTHS = (0.4, 0.5, 0.6, 0.7, 0.8, 1.0)
#: Reading stops when at most this share of a block's candidates is left.
LEFT = 0.05


class SortedLists:
    """The sorted lists of one block of candidates."""

    def __init__(self, vectors: np.ndarray):
        self.values = vectors.astype(np.float64)
        order = np.argsort(vectors, axis=0, kind="stable")
        self.place = np.empty_like(order)
        np.put_along_axis(self.place, order, np.arange(len(vectors))[:, None], axis=0)
        self.ranked = np.take_along_axis(self.values, order, axis=0)
        self.squares = (self.values ** 2).sum(axis=1)

    def read(self, depth: float) -> None:
        """Read all lists down to ``depth`` from the top, for positive weights, and from the bottom, for negative ones."""
        n = len(self.values)
        count = max(1, int(np.ceil(n * depth)))
        seen = np.concatenate([self.place >= n - count, self.place < count], axis=1)
        both = np.concatenate([self.values, self.values], axis=1)
        last = np.concatenate([self.ranked[n - count], self.ranked[count - 1]])
        self.unseen = (~seen).astype(np.float64).T
        self.known = np.where(seen, both, 0).T
        self.limits = np.where(seen, both, last).T
        self.known_squares = self.known ** 2

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of every candidate's score, one row per query."""
        weights = np.concatenate([np.maximum(queries, 0), np.minimum(queries, 0)], axis=1).astype(np.float64)
        score = weights @ self.known
        rest = np.maximum(self.squares - (weights != 0) @ self.known_squares, 0) * (weights ** 2 @ self.unseen)
        rest = np.sqrt(rest) * (1 + 1e-9)  # rounding must not make a bound too tight
        return score - rest, np.minimum(score + rest, weights @ self.limits)


def best_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> pd.DataFrame:
    """The ``k`` best candidates of each query with their exact scores; ties go to the smaller id.

    A candidate with the query's own id is passed over.  ``read`` is the share of the lists that the query has read.
    Whole components are exact as long as a score stays under 2 ** 53.
    """
    best = [(ids[:0], np.zeros(0, np.int64))] * len(queries)
    least_known, read = np.full(len(queries), -np.inf), np.zeros(len(queries))
    for start in range(0, len(ids), LIST_LENGTH):
        block_ids, block = ids[start:start + LIST_LENGTH], vectors[start:start + LIST_LENGTH]
        lists, n, open_ = SortedLists(block), len(block), np.arange(len(queries))
        for depth in DEPTHS:
            lists.read(depth)
            waiting = []
            for at in range(0, len(open_), QUERIES_AT_ONCE):
                batch = open_[at:at + QUERIES_AT_ONCE]
                lower, upper = lists.bounds(queries[batch])
                own = query_ids[batch, None] == block_ids[None, :]
                lower[own] = -np.inf
                least = np.partition(lower, n - k, axis=1)[:, n - k] if n >= k else np.full(len(batch), -np.inf)
                alive = (upper >= np.maximum(least, least_known[batch])[:, None]) & ~own
                settled = (alive.sum(axis=1) <= max(k, LEFT * n)) | (depth == 1)
                for i in np.flatnonzero(settled):
                    q, rows = batch[i], np.flatnonzero(alive[i])
                    found = np.concatenate([best[q][0], block_ids[rows]])
                    scores = np.concatenate([best[q][1], block[rows] @ queries[q]])
                    first = np.lexsort((found, -scores))[:k]
                    best[q] = found[first], scores[first]
                    if len(first) == k:
                        least_known[q] = scores[first[-1]]
                read[batch[settled]] += depth * n / len(ids)
                waiting.append(batch[~settled])
            open_ = np.concatenate(waiting)
            if not len(open_):
                break
    sizes = [len(found) for found, _ in best]
    return pd.DataFrame({"query_id": np.repeat(query_ids, sizes), "vec_id": np.concatenate([b[0] for b in best] or [ids[:0]]),
                         "score": np.concatenate([b[1] for b in best] or [ids[:0]]), "read": np.repeat(read, sizes)})


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best candidates of every query, all if there are fewer.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers.  Rows without an id or a vector take no part,
    and a query meets only vectors of its own length.  Every block of queries meets every block of candidates in one
    task of bounded size, and a query's best rows of all blocks are merged.  A candidate is copied once for every
    ``ROWS_PER_TASK`` queries.
    """
    queries, candidates = (materialized(x.select("vec_id", "vector", F.size("vector").alias("n")).dropna()) for x in (queries, candidates))
    n_q, n_c = (max(1, -(-x.count() // size)) for x, size in (
        (queries, ROWS_PER_TASK), (candidates, ROWS_PER_TASK)))
    # Rows are dealt by id and content, so that repeated ids spread over the blocks too.
    dealt = lambda n: F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    q = queries.withColumn("q", dealt(n_q)).withColumn("c", every(n_c))
    c = candidates.withColumn("c", dealt(n_c)).withColumn("q", every(n_q))

    def best(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({x: np.zeros(0, np.int64) for x in ("query_id", "vec_id", "score")})
        return best_in_block(left["vec_id"].to_numpy(), np.stack(left["vector"]), right["vec_id"].to_numpy(),
                             np.stack(right["vector"]), k)[["query_id", "vec_id", "score"]]

    found = q.groupBy("n", "q", "c").cogroup(c.groupBy("n", "q", "c")).applyInPandas(
        best, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest embeddings of every 50th one, by the inner product of components in steps of 1/256.

    Vectors that are null or hold a null or non-finite component take no part.
    """
    table = read_table(spark, data_dir, "embeddings")
    usable = F.coalesce(F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))
    vectors = table.where(usable).select("vec_id", F.transform(
        "embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))
    return top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors)
