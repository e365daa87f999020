"""Fill-in-the-middle texts, token ids and the filter audit against plain versions, on odd texts and tables.

All texts are made up for these tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import permutations

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.test_corpus_operators import SCHEMA, odd_texts, plain, words
from vitrine.llm import audit, encoding, infilling, packing


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    shared = words(900, 31)
    return [*odd_texts(), "one <P> two", "a<S", "costs $1 \\1 {2}\n", "one<|endoftext|> two", "ÀÉ" * 2500, " " * 5000,
            words(80, 32) + shared + words(90, 33), shared, shared[7:], "a\u180e b\u3000 c  d\x1c e", "IT'S we'll 12 'S\r\n\t x"]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    """Tables with extra columns, of which some have names that operators use inside."""
    path = str(tmp_path_factory.mktemp("training-texts"))
    rows = [(i * 3 + 1, t, ["b", "a", None, ""][i % 4], 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "row as n", "row as fails", "row as ids", "row as digest")
    docs.repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i * 3 + 1, i % 3 % 2 if i % 5 else None, int(i % 4 == 2), "x") for i in range(0, len(texts), 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int, fails string").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_infilling_equals_cuts_of_unit_lists(spark, folder, texts, empty):
    got = {r["doc_id"]: tuple(r)[1:] for r in infilling.infilled_documents(spark, folder).collect()}
    expected = {}
    for doc_id, text in ((i * 3 + 1, plain(t)) for i, t in enumerate(texts)):
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        digest = sha(f"1:{doc_id}")
        h = [int(digest[k: k + 8], 16) for k in range(0, 32, 8)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(units[k]) for k in (slice(a), slice(a, b), slice(b, None)))
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            expected[doc_id] = (len(units), "plain", None, None, sha(text), sha(text))
        else:
            form = "spm" if h[3] % 100 < 20 else "psm"
            output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
            expected[doc_id] = (len(units), form, len(prefix), len(middle), sha(output), sha(text))
    assert got == expected and {r[1] for r in expected.values()} == {"plain", "psm", "spm"}
    assert infilling.fill_in_middle(empty).count() == 0


def test_infilling_takes_long_texts_missing_and_repeated_ids(spark):
    rows = [(None, "all rights reserved, " * 200_000), (2, "\n" * 4_000_000), (2, "a" * 4_000_000), (2, "a" * 4_000_000)]
    made = infilling.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"), plain_percent=0)
    back = made.select("n", (infilling.restored(made["output"], made["form"]) == made["text"]).alias("same")).collect()
    assert sorted(map(tuple, back)) == [(1, True), (1, True), (1_400_000, True), (4_000_000, True)]


def test_ids_and_decoded_texts_equal_the_tokenizers(spark, folder, texts, empty):
    ranks = packing.read_ranks(spark, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    expected = {}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(plain(text), add_special_tokens=False).ids
        expected[i * 3 + 1] = (len(ids), sha(",".join(map(str, ids))), sha(tokenizer.decode(ids, skip_special_tokens=False)))
    assert {r["doc_id"]: tuple(r)[1:] for r in encoding.encoded_documents(spark, folder).collect()} == expected
    back = encoding.decode(encoding.encode(spark.read.parquet(f"{folder}/documents.parquet"), ranks), ranks).collect()
    assert {r["doc_id"]: r["text"] for r in back} == {i * 3 + 1: plain(t) for i, t in enumerate(texts)}
    assert encoding.decode(encoding.encode(empty, ranks), ranks).count() == 0


def test_shared_passages_are_cut_into_the_same_chunks_and_encoded_once(texts):
    shared = words(3000, 41).encode()
    cut = lambda data: [data[a:b] for ends in [encoding.chunk_ends(data)] for a, b in zip([0, *ends], ends)]
    one, two = cut(words(50, 42).encode() + shared), cut(shared + words(70, 43).encode())
    assert len(set(one) & set(two)) >= len(one) - 3 > 5
    assert all(b"".join(cut(t.encode())) == t.encode() and all(c.decode() for c in cut(t.encode())) for t in texts if t)

    given = []
    encoder = encoding.Encoder(lambda text: given.append(text) or np.zeros(0, np.uint32))
    encoder.encode(shared, encoding.chunk_ends(shared))
    before = len("".join(given))
    copy = words(50, 42).encode() + shared
    encoder.encode(copy, encoding.chunk_ends(copy))
    assert len("".join(given)) - before < len(copy) / 5


def test_any_cuts_give_the_same_ids(texts):
    """Joins are repaired wherever a text is cut, and whatever the encoder has forgotten."""
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    encoder = encoding.Encoder(lambda text: np.array(tokenizer.encode(text).ids, np.uint32), memory=300)
    r = random.Random(5)
    for text in filter(None, texts):
        text = text[:3000]
        ends = sorted({*(len(text[: r.randrange(1, len(text) + 1)].encode()) for _ in range(20)), len(text.encode())})
        assert encoder.encode(text.encode(), ends).tolist() == tokenizer.encode(text).ids


def test_audit_equals_filters_applied_in_every_order(spark, folder, texts, empty):
    got = {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in audit.filter_interactions(spark, folder).collect()}
    rows = []
    for i, text in enumerate(map(plain, texts)):
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {"A": len(w) < 50, "B": 100 * len(set(w)) < 65 * len(w), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                  "D": bool(re.search("[#$%&*|]", text)), "E": text in map(plain, texts[:i])}
        rows.append((["b", "a", "", ""][i % 4], {f for f in failed if failed[f]}, i % 2 == 0 and i % 5 > 0 and i % 3 == 1, i % 4 == 2))
    expected, removed_by = {}, {}
    for part in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left, before = own, []
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[1]], [r for r in left if f not in r[1]]
                removed_by[part, f] = removed_by.get((part, f), 0) + len(gone)
                expected[part, order, step] = (len(left), len(gone), sum(f in r[1] for r in before),
                                               sum(r[1] == {f} for r in own), sum(r[2] for r in gone), sum(r[3] for r in gone))
                before += gone
    assert got == {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}
    assert audit.audit(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


def test_copies_with_missing_or_repeated_ids(spark):
    rows = [(None, "x"), (3, "x"), (3, "x"), (4, "x"), (None, "y"), (None, "y"), (5, None), (6, "")]
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, source string")
    copies = [r["doc_id"] for r in audit.failures(docs).where("fails >= 16").collect()]
    assert sorted(copies, key=str) == [4, 6, None]


def test_long_texts_are_counted_in_stretches(monkeypatch):
    monkeypatch.setattr(audit, "STRETCH", 10)
    text = words(300, 9) + "\t\r\n" + "z" * 40
    assert audit.word_counts(text.encode()) == (len(text.split()), len(set(text.split())))
