"""Every stage of the corpus pipeline on odd, repeated and missing rows.

All texts and labels are made up for these tests.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, s string, threshold int, found binary, row int, dealt int, fp long"


def text(n: int, seed: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents with names that operators use inside, and labels for some of them."""
    texts = [None, "", " ", "🙂", text(5000, 1), text(80, 2), text(80, 2), *(text(60, i) for i in range(10, 60))]
    rows = [(i, t, [None, "a", "b"][i % 3], "x", 1, None, 2, 3, 4) for i, t in enumerate(texts)]
    rows += [rows[9], (9, text(70, 99), "a", *rows[0][3:]), (None, text(70, 98), None, *rows[0][3:]), (None,) * 9]
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 9 == 0)) for i in range(40)] + [(3, None), (4000, 1)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_and_take_odd_rows(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns and [f.dataType for f in out.schema] == [f.dataType for f in docs.schema]
    assert out.count() > 0
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_near_copies_leave_one_document_and_no_other_text_is_lost(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_near_copies(spark, docs, folder).collect()]
    ids = [i for i, _ in kept]
    assert 5 in ids and 6 not in ids and ids.count(None) == 2
    assert {t for _, t in kept if t and t.strip()} == {r["text"] for r in docs.collect() if r["text"] and r["text"].strip()}
    assert ids.count(9) == 2


def test_whole_pipeline_packs_what_is_left(spark, folder):
    packed = corpus_pipeline.run(spark, folder).toPandas()
    assert len(packed) and (packed.groupby("sequence_id")["length"].sum() <= 2048).all()
