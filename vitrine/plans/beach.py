"""Beach-weather classification jobs: hold-out split, 3-NN, accuracy, new points."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.formatting import percent_text
from vitrine.operators import knn
from vitrine.session import checkpoint_root, fresh_folder
from vitrine.sources.tables import read_weather, read_weather_queries, write_page

K = 3
SEED = 42
TEST_PERCENT = 30

# Numbers of neighbours that the tuning compares.
CANDIDATE_KS = (1, 3, 7, 15, 31, 63)


def feature_label_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weather row's id, features [temperatura, umidade] as unscaled doubles, and label."""
    return knn.feature_label_table(read_weather(spark, data_dir))


def split_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather rows with their hold-out set ('teste' or 'treino'), seed 42, 30 % test."""
    return knn.holdout_split(read_weather(spark, data_dir), SEED, TEST_PERCENT)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each weather row's hold-out set: the first ceil(30 %) rows in md5('42:' + id) order are 'teste'."""
    return split_weather(spark, data_dir).select("medicao_id", "conjunto")


def _parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training and test rows of one materialised split (checkpointed to the shared folder)."""
    checkpoint_root(spark)
    split = split_weather(spark, data_dir).checkpoint(eager=True)
    return (split.where(F.col("conjunto") == "treino"), split.where(F.col("conjunto") == "teste"))


def knn_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three nearest training rows of every test row, with distance and label."""
    train, test = _parts(spark, data_dir)
    near = knn.nearest_neighbours(train, test, K)
    return (knn.neighbours_of_rows(test, near, "medicao_id")
            .select("medicao_id", "ordem", "vizinho", "distancia", "alvo"))


def knn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """True and predicted label of every test row (3-NN majority vote, ties to the smaller label)."""
    train, test = _parts(spark, data_dir)
    predicted = knn.predict(train, test, "medicao_id", K)
    return test.select("medicao_id", "alvo").join(predicted, "medicao_id")


def accuracy_of(predictions: DataFrame) -> DataFrame:
    """Test rows, correct predictions and their share, in one aggregate."""
    return predictions.agg(
        F.count(F.lit(1)).alias("teste"),
        F.count_if(F.col("previsao") == F.col("alvo")).alias("acertos"),
        F.avg((F.col("previsao") == F.col("alvo")).cast("double")).alias("acuracia"))


def knn_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out accuracy as a fraction and as a percentage with two places."""
    return accuracy_of(knn_predict(spark, data_dir)).select(
        "acuracia", percent_text(F.col("acuracia") * 100, 2).alias("acuracia_pct_fmt"))


def beach_knn_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Split, fit, score the held-out rows and report the accuracy.

    The predictions and the scores of new points are written to ``folder``, by default a new one under the
    checkpoint directory.
    """
    folder = folder or fresh_folder(spark, "beach")
    train, test = _parts(spark, data_dir)
    new = read_weather_queries(spark, data_dir)
    # One search serves the test rows and the new points.
    points = test.select(*knn.FEATURES).unionByName(new.select(*knn.FEATURES))
    votes = knn.vote(knn.nearest_neighbours(train, points, K)).checkpoint()
    predicted = test.select("medicao_id", "alvo").join(knn.neighbours_of_rows(test, votes, "medicao_id"), "medicao_id")
    write_page({"predictions": predicted, "new_points": _named(knn.neighbours_of_rows(new, votes, "consulta_id"))}, folder)
    predicted = spark.read.parquet(f"{folder}/predictions")
    train_size = train.select(F.count(F.lit(1))).scalar()
    return accuracy_of(predicted).select(
        train_size.alias("treino"), "teste", "acertos", "acuracia",
        percent_text(F.col("acuracia") * 100, 2).alias("acuracia_fmt"))


def _named(predicted: DataFrame) -> DataFrame:
    return predicted.select("consulta_id", "previsao", knn.decision_text().alias("decisao"))


def _score(spark: SparkSession, data_dir: str, exact: bool) -> DataFrame:
    train, _ = _parts(spark, data_dir)
    queries = read_weather_queries(spark, data_dir)
    return _named(knn.predict(train, queries, "consulta_id", K, exact=exact))


def knn_score_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the new points against the training split, naming the decision."""
    return _score(spark, data_dir, exact=True)


def knn_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """As knn_score_new, but each point is only compared with the cell it lies in."""
    return _score(spark, data_dir, exact=False)


def knn_tuning_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """How well each number of neighbours predicts the training rows, and the hold-out accuracy of the best one.

    Each training row is predicted from the others, so the held-out rows have no say in the choice; ties go to the
    smaller k.  The new points, classified with the chosen k, are written to ``folder`` (by default a new one under
    the checkpoint directory).  With fewer than two training rows there is nothing to choose: the result is empty
    and no point is classified.
    """
    folder = folder or fresh_folder(spark, "knn-tuning")
    train, test = _parts(spark, data_dir)
    rows = train.count()
    ks = [k for k in CANDIDATE_KS if k < rows]
    if not ks:
        return spark.createDataFrame([], "k int, acertos long, acuracia double, escolhido boolean, acuracia_teste double")
    results = knn.leave_one_out(train, ks).checkpoint()
    chosen = results.orderBy(F.desc("acertos"), "k").first()["k"]  # one of at most six rows
    write_page({"new_points": knn.predict(train, read_weather_queries(spark, data_dir), "consulta_id", chosen)}, folder)
    predicted = test.select("medicao_id", "alvo").join(knn.predict(train, test, "medicao_id", chosen), "medicao_id")
    accuracy = accuracy_of(predicted).select("acuracia").scalar()
    best = F.col("k") == chosen
    return results.select("k", "acertos", (F.col("acertos") / F.lit(rows)).alias("acuracia"), best.alias("escolhido"),
                          F.when(best, accuracy).alias("acuracia_teste"))


# Reference SQL (DuckDB dialect) stating what the jobs above return.  The
# neighbour search here is a brute-force comparison of every test row with
# every training row, which is fine for a check on small tables.

SPLIT_SQL = """
WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY md5('42:' || CAST(medicao_id AS VARCHAR)), medicao_id) AS pos,
           count(*) OVER () AS n
    FROM clima_praia
)
SELECT *, CASE WHEN pos <= (3 * n + 9) // 10 THEN 'teste' ELSE 'treino' END AS conjunto FROM ordered"""

TRAIN_TEST_SPLIT_SQL = "SELECT medicao_id, conjunto FROM (" + SPLIT_SQL + ")"

FEATURE_LABEL_TABLE_SQL = """
SELECT medicao_id, [CAST(temperatura AS DOUBLE), CAST(umidade AS DOUBLE)] AS features, alvo FROM clima_praia"""

_NEIGHBOURS_SQL = "WITH split AS (" + SPLIT_SQL + """),
train AS (SELECT * FROM split WHERE conjunto = 'treino'),
pairs AS (
    SELECT q.{qid} AS qid, t.medicao_id AS vizinho, t.alvo,
           (CAST(q.temperatura AS DOUBLE) - t.temperatura) ** 2
           + (CAST(q.umidade AS DOUBLE) - t.umidade) ** 2 AS d2
    FROM {queries} q, train t
),
near AS (
    SELECT *, row_number() OVER (PARTITION BY qid ORDER BY d2, vizinho) AS ordem FROM pairs
    QUALIFY ordem <= 3
),
votes AS (
    SELECT qid, alvo, count(*) AS c FROM near GROUP BY qid, alvo
),
predicted AS (
    SELECT qid, arg_min(alvo, [-c, alvo]) AS previsao FROM votes GROUP BY qid
)"""

KNN_NEIGHBORS_SQL = _NEIGHBOURS_SQL.format(qid="medicao_id", queries="(SELECT * FROM split WHERE conjunto = 'teste')") + """
SELECT qid AS medicao_id, CAST(ordem AS INTEGER) AS ordem, vizinho, sqrt(d2) AS distancia, alvo FROM near"""

KNN_PREDICT_SQL = _NEIGHBOURS_SQL.format(qid="medicao_id", queries="(SELECT * FROM split WHERE conjunto = 'teste')") + """
SELECT s.medicao_id, s.alvo, CAST(p.previsao AS INTEGER) AS previsao
FROM split s JOIN predicted p ON s.medicao_id = p.qid"""

KNN_ACCURACY_SQL = "WITH p AS (" + KNN_PREDICT_SQL + """)
SELECT avg(CASE WHEN previsao = alvo THEN 1e0 ELSE 0e0 END) AS acuracia,
       format('{:.2f}', avg(CASE WHEN previsao = alvo THEN 1e0 ELSE 0e0 END) * 100) || '%' AS acuracia_pct_fmt
FROM p"""

BEACH_KNN_JOB_SQL = "WITH p AS (" + KNN_PREDICT_SQL + """)
SELECT (SELECT count(*) FROM clima_praia) - count(*) AS treino, count(*) AS teste,
       count(*) FILTER (WHERE previsao = alvo) AS acertos,
       avg(CASE WHEN previsao = alvo THEN 1e0 ELSE 0e0 END) AS acuracia,
       format('{:.2f}', avg(CASE WHEN previsao = alvo THEN 1e0 ELSE 0e0 END) * 100) || '%' AS acuracia_fmt
FROM p"""

KNN_SCORE_NEW_SQL = _NEIGHBOURS_SQL.format(qid="consulta_id", queries="clima_consulta") + """
SELECT qid AS consulta_id, CAST(previsao AS INTEGER) AS previsao,
       CASE WHEN previsao = 1 THEN 'Vai à praia 🏖️' ELSE 'Não vai à praia 🏠' END AS decisao
FROM predicted"""
