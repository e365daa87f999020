"""k-nearest neighbours: the twelve beach rows, brute force on the tables, and ties."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrine.operators import knn
from vitrine.sources.tables import read_weather, read_weather_queries

# Temperature, humidity and whether people went to the beach; the id is the list position.
BEACH = [(18, 90, 0), (20, 85, 0), (22, 80, 0), (25, 70, 1), (27, 65, 1), (30, 50, 1),
         (15, 95, 0), (28, 55, 1), (23, 75, 1), (19, 88, 0), (26, 60, 1), (21, 82, 0)]
SCHEMA = "medicao_id long, temperatura long, umidade long, alvo int"


@pytest.fixture(scope="module")
def weather(spark):
    return spark.createDataFrame([(i, t, u, a) for i, (t, u, a) in enumerate(BEACH)], SCHEMA)


def test_split_sizes_and_membership(weather):
    split = knn.holdout_split(weather).collect()
    test = sorted(r["medicao_id"] for r in split if r["conjunto"] == "teste")
    assert len(test) == 4 and len(split) == 12
    order = sorted(range(12), key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    assert test == sorted(order[:4])


def test_explicit_holdout_predictions(spark, weather):
    test = weather.where(F.col("medicao_id").isin(0, 8, 9, 10))
    train = weather.where(~F.col("medicao_id").isin(0, 8, 9, 10))
    got = {r["medicao_id"]: r["previsao"] for r in knn.predict(train, test, "medicao_id").collect()}
    assert got == {0: 0, 8: 0, 9: 0, 10: 1}
    new = spark.createDataFrame([(100, 29, 52)], "consulta_id long, temperatura long, umidade long")
    scored = knn.predict(train, new, "consulta_id").select("previsao", knn.decision_text()).first()
    assert scored[0] == 1 and scored[1] == "Vai à praia 🏖️"


def test_ties_go_to_the_smaller_id_and_label(spark):
    # Made-up points: four training rows at the same distance with labels 1, 0, 1, 0.
    train = spark.createDataFrame([(10, 0, 1, 1), (11, 1, 0, 0), (12, 0, -1, 1), (13, -1, 0, 0)], SCHEMA)
    query = spark.createDataFrame([(1, 0, 0)], "consulta_id long, temperatura long, umidade long")
    near = knn.nearest_neighbours(train, query, k=3).orderBy("ordem").collect()
    assert [r["vizinho"] for r in near] == [10, 11, 12]
    assert knn.predict(train, query, "consulta_id", k=2).first()["previsao"] == 0


def test_too_few_training_rows_is_an_error(spark):
    train = spark.createDataFrame([(1, 0, 0, 1), (2, 1, 1, 0)], SCHEMA)
    query = spark.createDataFrame([(1, 0, 0)], "consulta_id long, temperatura long, umidade long")
    with pytest.raises(ValueError):
        knn.nearest_neighbours(train, query, k=3)


def _brute_force(train_rows, points, k=3):
    xy = np.array([(r["temperatura"], r["umidade"]) for r in train_rows], float)
    ids = np.array([r["medicao_id"] for r in train_rows])
    labels = np.array([r["alvo"] for r in train_rows])
    out = []
    for x, y in points:
        d2 = (xy[:, 0] - x) ** 2 + (xy[:, 1] - y) ** 2
        near = np.lexsort((ids, d2))[:k]
        values, counts = np.unique(labels[near], return_counts=True)
        out.append(int(values[np.argmax(counts)]))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_equals_brute_force(spark, data_root, folder):
    path = data_dir(data_root, folder)
    train = read_weather(spark, path)
    queries = read_weather_queries(spark, path)
    got = {r["consulta_id"]: r["previsao"] for r in knn.predict(train, queries, "consulta_id").collect()}
    rows = queries.collect()
    expected = dict(zip([r["consulta_id"] for r in rows],
                        _brute_force(train.collect(), [(r["temperatura"], r["umidade"]) for r in rows]),
                        strict=True))
    assert got == expected


def test_sparse_points_need_other_cells(spark):
    # Made-up far-apart training points whose nearest rows lie in several cells.
    train = spark.createDataFrame([(1, 0, 0, 0), (2, 1000, 0, 1), (3, 0, 1000, 1), (4, 1000, 1000, 1),
                                   (5, 1, 1, 0), (6, 2, 2, 0)] + [(10 + i, 500 + i, 500, 1) for i in range(50)],
                                  SCHEMA)
    query = spark.createDataFrame([(1, 0, 990), (2, 3, 3)], "consulta_id long, temperatura long, umidade long")
    near = knn.nearest_neighbours(train, query, k=3, cell_rows=3)
    got = {(r["_q0"], r["ordem"]): r["vizinho"] for r in near.collect()}
    assert got[(3.0, 1)] == 6 and got[(0.0, 1)] == 3


def test_approximate_mode_answers_every_point_and_mostly_agrees(spark, data_root):
    path = data_dir(data_root, "sf0.01")
    train = read_weather(spark, path)
    queries = read_weather_queries(spark, path)
    exact = {r["consulta_id"]: r["previsao"] for r in knn.predict(train, queries, "consulta_id").collect()}
    rough = {r["consulta_id"]: r["previsao"]
             for r in knn.predict(train, queries, "consulta_id", exact=False).collect()}
    assert set(rough) == set(exact) and set(rough.values()) <= {0, 1}
    agree = sum(rough[q] == exact[q] for q in exact) / len(exact)
    assert agree >= 0.8


def test_crowded_area_is_cut_into_many_cells(spark, monkeypatch):
    # Made-up measurements: nine of ten lie in one small area, and the cells are planned from a sample.
    monkeypatch.setattr(knn, "SAMPLED_ROWS", 4000)
    r = np.random.default_rng(3)
    xy = np.concatenate([500 + r.random((9000, 2)), r.random((1000, 2)) * 1000]).round(3)
    train = spark.createDataFrame([(i, float(x), float(y), i % 2) for i, (x, y) in enumerate(xy)], "medicao_id long, a double, b double, alvo int")
    points = np.concatenate([500 + r.random((200, 2)), r.random((100, 2)) * 1200 - 100]).round(3)
    queries = spark.createDataFrame([(float(x), float(y)) for x, y in points], "a double, b double")
    near = knn.nearest_neighbours(train, queries, 5, ("a", "b")).orderBy("_q0", "_q1", "ordem").collect()
    expected = []
    for x, y in sorted(map(tuple, points)):
        d2 = (xy[:, 0] - x) ** 2 + (xy[:, 1] - y) ** 2
        expected += [(x, y, n + 1, int(i)) for n, i in enumerate(np.lexsort((np.arange(len(xy)), d2))[:5])]
    assert [(n["_q0"], n["_q1"], n["ordem"], n["vizinho"]) for n in near] == expected
    cells = knn.Cells(xy[::3], 32)
    sizes = train.groupBy(cells.within([F.col("a"), F.col("b")], F.lit(0.0)).alias("cell")).count().toPandas()["count"]
    assert len(sizes) > 50 and sizes.max() < 400
