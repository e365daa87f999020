"""Connected components of an undirected graph, by joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.common import materialized


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (columns ``u, v``); the root is the component's smallest node.

    Each turn links every node's larger neighbours, then its smaller ones, to its smallest neighbour.  Components
    shrink to stars in about log(n) turns.  Minima are aggregated before the shuffle and a busy node meets them in
    an ordinary join, which adaptive execution can split.  Self-links and nulls are ignored; no edges, no rows.
    """
    links = materialized(edges.where(F.col("u") != F.col("v"))
                         .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("n"), F.least("u", "m").alias("m"))
        larger = (both.where(F.col("v") > F.col("u")).join(smallest, F.col("u") == F.col("n"))
                  .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = larger.groupBy("u").agg(F.min("v").alias("m")).withColumnRenamed("u", "n")
        smaller = larger.join(lowest, F.col("u") == F.col("n")).select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v"))))
            .alias("e")).select("e.*")
        links = materialized(smaller.where(F.col("u") != F.col("v")).distinct())
    return links.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
