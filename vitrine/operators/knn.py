"""k-nearest-neighbour classification as distributed DataFrame jobs.

Spark ML has no k-nearest-neighbour classifier, and a cross join of training
and query rows grows with their product.  The search here is exact and
proportional to the data instead:

* **Training rows per point.** Rows at the same feature point are equally
  far from any query, and ties go to the smaller id, so only the k smallest
  ids of each distinct point can ever be neighbours.  A windowed
  ``row_number() <= k`` (planned with a partial ``WindowGroupLimit`` before
  the shuffle) keeps those.
* **Query points.** Query rows at the same point get the same neighbours, so
  the search runs once per distinct query point and is joined back.
* **Cells that follow the data.** A k-d tree cuts space at medians of a bounded
  sample, so every cell holds about as many training rows as any other,
  however crowded one area is.  Each query point is first compared with its
  own cell.  The k-th distance found there limits the search: the second
  step visits only the other cells that lie within it, which makes the result
  exact.  Each step is checkpointed to the shared checkpoint folder, so a
  lost executor repeats one step at most.

Distances are Euclidean on the features cast to double, neighbours are
ordered by squared distance then id, and the vote goes to the most frequent
label, a tie to the smaller label.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.operators.ordering import number_rows
from vitrine.session import checkpoint_root

FEATURES = ("temperatura", "umidade")

# Training rows that the cells are planned from; larger tables are sampled.
SAMPLED_ROWS = 250_000

# Decision texts for the two beach labels.
GOES_TO_BEACH = "Vai à praia 🏖️"
STAYS_HOME = "Não vai à praia 🏠"


def feature_label_table(weather: DataFrame, features: Sequence[str] = FEATURES,
                        id_col: str = "medicao_id", label_col: str = "alvo") -> DataFrame:
    """id, features as array<double> in the given order (unscaled), label."""
    return weather.select(id_col, F.array(*[F.col(f).cast("double") for f in features])
                          .alias("features"), label_col)


def holdout_split(df: DataFrame, seed: int = 42, test_percent: int = 30,
                  id_col: str = "medicao_id", set_col: str = "conjunto") -> DataFrame:
    """Seeded, unstratified hold-out split.

    Rows are ordered by md5 of '<seed>:<id>' (ties by id); the first
    ceil(test_percent% of n) rows are 'teste', the rest 'treino'.  The order
    is numbered by the distributed numbering, and the test size is a scalar
    subquery, so no row passes through the driver.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))
    keyed = (df.withColumn("_md5", digest)
             .withColumn("_k", F.conv(F.substring("_md5", 1, 15), 16, 10).cast("bigint")))
    numbered = number_rows(keyed, "_k", "_pos", tie_cols=["_md5", id_col])
    test_size = df.select(
        ((F.count(F.lit(1)) * test_percent + 99) / 100).cast("bigint").alias("t")).scalar()
    return (numbered.withColumn(set_col, F.when(F.col("_pos") < test_size, F.lit("teste"))
                                .otherwise(F.lit("treino")))
            .drop("_md5", "_k", "_pos"))


def _point_cols(prefix: str, dims: int) -> list[str]:
    return [f"{prefix}{i}" for i in range(dims)]


def _sum(columns: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a + b, columns)


class Cells:
    """A k-d tree over a sample of points; its leaves are the cells, each with ``least`` or more points of the sample."""

    def __init__(self, points: np.ndarray, least: int):
        self.axis, self.split, self.low, self.high = [], [], [], []
        self.depth = 0
        self._add(points, max(least, 1), 0)

    def _add(self, points: np.ndarray, least: int, depth: int) -> int:
        node = len(self.axis)
        for column, nothing in ((self.axis, None), (self.split, None), (self.low, node), (self.high, node)):
            column.append(nothing)
        self.depth = max(self.depth, depth)
        # The widest axis is cut at its median; one on which too many points are equal gives way to the next.
        for axis in np.argsort(-np.ptp(points, axis=0), kind="stable"):
            split = float(np.partition(points[:, axis], (len(points) - 1) // 2)[(len(points) - 1) // 2])
            below = points[:, axis] <= split
            if min(below.sum(), (~below).sum()) >= least:
                self.axis[node], self.split[node] = int(axis), split
                self.low[node] = self._add(points[below], least, depth + 1)
                self.high[node] = self._add(points[~below], least, depth + 1)
                break
        return node

    def _at(self, values: list, kind: str, node: Column) -> Column:
        return F.get(F.lit(values).cast(f"array<{kind}>"), node)

    def within(self, point: Sequence[Column], radius: Column) -> Column:
        """Every cell that may hold a point within ``radius``, in an array; radius 0 gives the point's own cell."""
        def next_nodes(node: Column) -> Column:
            value = F.get(F.array(*point), self._at(self.axis, "int", node))
            split = self._at(self.split, "double", node)
            low, high = self._at(self.low, "int", node), self._at(self.high, "int", node)
            return F.when(split.isNull(), F.array(node)).otherwise(F.concat(
                F.when(value - radius <= split, F.array(low)).otherwise(F.array().cast("array<int>")),
                F.when(value + radius > split, F.array(high)).otherwise(F.array().cast("array<int>"))))

        root = F.array(F.lit(0))
        if not self.depth:
            return root
        return F.aggregate(F.sequence(F.lit(1), F.lit(self.depth)), root,
                           lambda nodes, _: F.flatten(F.transform(nodes, next_nodes)))


def nearest_neighbours(train: DataFrame, queries: DataFrame, k: int = 3,
                       features: Sequence[str] = FEATURES, id_col: str = "medicao_id",
                       label_col: str = "alvo", exact: bool = True, cell_rows: int = 32) -> DataFrame:
    """The k nearest training rows of every distinct query point.

    Returns one row per (query point, neighbour): the point's features as
    ``_q0.._q{d-1}``, ``ordem`` (1..k), ``vizinho`` (training id),
    ``distancia`` and the neighbour's label.  A cell holds ``cell_rows`` or
    more training rows, up to twice as many as long as the sample holds all
    of them.  With ``exact=False`` a point is only compared with its own cell
    (an approximate search for inputs where exact search costs too much).
    """
    dims = len(features)
    tcols, qcols = _point_cols("_t", dims), _point_cols("_q", dims)
    per_point = Window.partitionBy(*tcols).orderBy(F.col(id_col))
    kept = (train.select(*[F.col(f).cast("double").alias(t) for f, t in zip(features, tcols, strict=True)],
                         F.col(id_col), F.col(label_col))
            .withColumn("_rn", F.row_number().over(per_point)).where(F.col("_rn") <= k).drop("_rn"))
    rows = kept.count()
    if rows < k:
        raise ValueError(f"need at least {k} training rows, found {rows}")
    sample = kept.select(*tcols)
    if rows > SAMPLED_ROWS:
        sample = sample.sample(SAMPLED_ROWS / rows, seed=1)
    cells = Cells(sample.toPandas().to_numpy(float), max(cell_rows, k))

    checkpoint_root(train.sparkSession)
    stored = kept.select(*tcols, cells.within([F.col(t) for t in tcols], F.lit(0.0))[0].alias("_cell"),
                         F.col(id_col).alias("vizinho"), F.col(label_col).alias("_label"))
    points = [F.col(q) for q in qcols]
    home = (queries.select(*[F.col(f).cast("double").alias(q) for f, q in zip(features, qcols, strict=True)]).distinct()
            .withColumn("_cell", cells.within(points, F.lit(0.0))[0]))
    d2 = _sum([(F.col(q) - F.col(t)) ** 2 for q, t in zip(qcols, tcols, strict=True)])
    nearest = Window.partitionBy(*qcols).orderBy("_d2", "vizinho")

    def compared(probes: DataFrame) -> DataFrame:
        return probes.join(stored, "_cell").select(*qcols, "_cell", "vizinho", "_label", d2.alias("_d2"))

    def best(candidates: DataFrame) -> DataFrame:
        return candidates.withColumn("ordem", F.row_number().over(nearest)).where(F.col("ordem") <= k)

    found = best(compared(home)).checkpoint(eager=True)
    if exact:
        # A little more than the k-th distance, so that rounding leaves no equally near row out.
        reach = found.where(F.col("ordem") == k).withColumn("_near", cells.within(points, F.sqrt("_d2") * (1 + 1e-9)))
        others = reach.select(*qcols, F.explode(F.array_remove("_near", F.col("_cell"))).alias("_cell"))
        found = best(found.drop("ordem").unionByName(compared(others))).checkpoint(eager=True)
    return found.select(*qcols, F.col("ordem").cast("int").alias("ordem"), "vizinho",
                        F.sqrt("_d2").alias("distancia"), F.col("_label").alias(label_col))


def neighbours_of_rows(queries: DataFrame, neighbours: DataFrame, query_id: str,
                       features: Sequence[str] = FEATURES) -> DataFrame:
    """Attach the neighbours of each query point to every query row at that point."""
    qcols = _point_cols("_q", len(features))
    keyed = queries.select(F.col(query_id), *[F.col(f).cast("double").alias(q)
                                              for f, q in zip(features, qcols, strict=True)])
    return keyed.join(neighbours, qcols).drop(*qcols)


def vote(neighbours: DataFrame, label_col: str = "alvo", features: Sequence[str] = FEATURES) -> DataFrame:
    """Majority label per query point; a tie goes to the smallest label."""
    qcols = _point_cols("_q", len(features))
    return neighbours.groupBy(*qcols).agg(
        F.mode(label_col, deterministic=True).cast("int").alias("previsao"))


def predict(train: DataFrame, queries: DataFrame, query_id: str, k: int = 3,
            features: Sequence[str] = FEATURES, id_col: str = "medicao_id",
            label_col: str = "alvo", exact: bool = True) -> DataFrame:
    """query_id and the predicted label of every query row."""
    near = nearest_neighbours(train, queries, k, features, id_col, label_col, exact=exact)
    votes = vote(near, label_col, features)
    return neighbours_of_rows(queries, votes, query_id, features)


def leave_one_out(train: DataFrame, ks: Sequence[int], features: Sequence[str] = FEATURES,
                  id_col: str = "medicao_id", label_col: str = "alvo") -> DataFrame:
    """Per k: how many training rows are predicted right by their k nearest other training rows (``acertos``).

    One search finds the max(ks) + 1 nearest rows of each distinct point; a training row then leaves itself out of
    its point's list.  Every k must be below the number of training rows.
    """
    near = nearest_neighbours(train, train, max(ks) + 1, features, id_col, label_col)
    qcols = _point_cols("_q", len(features))
    lists = near.groupBy(*qcols).agg(
        F.array_sort(F.collect_list(F.struct("ordem", "vizinho", label_col))).alias("_near"))
    rows = neighbours_of_rows(train.withColumn("_row", F.struct(F.col(id_col).alias("id"), F.col(label_col).alias("label"))),
                              lists, "_row", features)
    others = F.filter("_near", lambda n: n["vizinho"] != F.col("_row.id"))

    def majority(k: int) -> Column:
        labels = F.transform(F.slice("_others", 1, k), lambda n: n[label_col])
        votes = F.transform(F.array_distinct(labels), lambda label: F.struct(
            (-F.size(F.filter(labels, lambda other: other == label))).alias("votes"), label.alias("label")))
        return F.array_min(votes)["label"]

    return (rows.select("_row", others.alias("_others"))
            .agg(*[F.count_if(majority(k) == F.col("_row.label")).alias(str(k)) for k in ks])
            .select(F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(str(k)).alias("acertos")) for k in ks])).alias("_r"))
            .select("_r.*"))


def decision_text(prediction: str = "previsao") -> Column:
    return F.when(F.col(prediction) == 1, F.lit(GOES_TO_BEACH)).otherwise(F.lit(STAYS_HOME))
