"""Corpus operators against brute-force results on small, odd tables.

All texts are made up for these tests, insults and license lines included.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vitrine.llm import (
    components, language, licenses, mixing, packing, passages, repetition, revisits, simhash, topk, toxicity,
)

SCHEMA = "doc_id long, text string, source string, row long"


def words(n: int, seed: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdeéß") for _ in range(r.randint(1, 7))) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, copies, near copies, shared passages, runs of one letter, and a long text."""
    shared = words(30, 1)
    return [None, "", " \n\t ", "x", words(60, 2), words(60, 2), words(60, 2) + " end", words(200, 3) + shared,
            shared + words(50, 4), "a" * 300, "b" + "a" * 200, "ab " * 90, words(4000, 5), words(30, 6) + "\n" + words(30, 6),
            "Released under the MIT License. Apache License, Version 2.0 cc by-nc CC BY NC", "🙂é" * 40, "x" + "🙂é" * 30]


@pytest.fixture(scope="module")
def docs(spark):
    """An extra column clashes with a name that operators use inside."""
    rows = [(i * 3, t, ["b", "a", None][i % 3], 5) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain(text: str | None) -> str:
    return text or ""


def test_mix_takes_each_sources_share(spark, docs, empty):
    rows = [(i, words(1 + i % 40, i), ["a", "b", "c", None][min(i % 7, 3)], 0) for i in range(3000)]
    plan = mixing.mix_plan(spark.createDataFrame(rows, SCHEMA)).toPandas()
    sizes = plan.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"))
    sizes["taken"] = (plan["size"] * plan["repeats"]).groupby(plan["source"].fillna("~")).sum().to_numpy()
    assert sizes["target"].sum() == pytest.approx(sizes["size"].sum())
    assert (abs(sizes["taken"] - sizes["target"]) <= 45).all() and plan["repeats"].max() <= 3
    # Shares follow 5, 2, 1, 5 where no source is too small for its share.
    open_ = sizes[sizes["target"] < 3 * sizes["size"] - 1]
    weight = {"a": 5, "b": 2, "c": 1}
    assert np.ptp([t / weight.get(s, 5) for s, t in open_["target"].items()]) < 1e-6 * sizes["size"].sum()
    assert mixing.mix_plan(docs).count() == docs.count() and mixing.mix_plan(empty).count() == 0
    assert mixing.mix(docs).columns == docs.columns


def test_license_phrases_are_found_at_every_place(docs, empty):
    texts, matches = licenses.license_matches(docs)
    places = texts.join(matches.where("exact"), "row").select("doc_id", "start", "label").collect()
    expected = set()
    for i, text in enumerate(odd_texts()):
        found = re.findall(licenses.WORD, plain(text).translate(str.maketrans(licenses.UPPER, licenses.LOWER)))
        for phrase, label in licenses.PHRASES.items():
            p = phrase.split()
            expected |= {(i * 3, k, label) for k in range(len(found)) if found[k: k + len(p)] == p}
    assert expected and {tuple(r) for r in places} == expected
    assert texts.count() == docs.count() and licenses.license_matches(empty)[1].count() == 0


def test_license_notices_match_by_containment(spark):
    rows = [(1, "redistribution and use in source or binary forms with or without modification are permitted", None, 0),
            (2, "redistribution of bread is permitted", None, 0)]
    texts, matches = licenses.license_matches(spark.createDataFrame(rows, SCHEMA))
    assert {(r["doc_id"], r["label"]) for r in texts.join(matches, "row").collect()} == {(1, "bsd")}


@pytest.mark.parametrize("text, labels", [
    ("Released under the Apache license", set()), ("Licensed under CC BY SA 4.0", {"cc-by-sa"}), ("Released under the MIT license.", {"mit"}),
    ("Licensed under the Apache License, Version 2.0 (the License)", {"apache-2"}), ("Licensed under CC BY 4.0.", {"cc-by"}),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", {"cc-by-nc"}),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", {"cc-by"}),
    ("This work is licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", {"cc-by-nc-sa"}),
    ("Redistribution of bread and wine in source or forms is not permitted", set()),
    ("you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License", {"lgpl"}),
    ("it under the terms of the GNU General Public License as published; you can redistribute it and/or modify", {"gpl"})])
def test_license_relatives_are_told_apart(spark, text, labels):
    assert {r["label"] for r in licenses.license_matches(spark.createDataFrame([(1, text)], "doc_id long, text string"))[1].collect()} == labels


def test_license_join_equals_comparing_every_block(spark, monkeypatch):
    """Made-up notices over few words; the texts are longer than a stretch."""
    monkeypatch.setattr(licenses, "STRETCH", 25)
    r = random.Random(8)
    pool = "a b c d e f g h i j".split()
    notices = [licenses.Notice(" ".join(r.sample(pool, n)), str(n)) for n in (3, 5, 6, 8)] + [licenses.Notice("a c e g i", "x", "c", "b")]
    texts = [" ".join(r.choices([*pool, "u", "v", "w", "x", "y", "z"], k=k)) for k in range(0, 130, 3)]
    expected = set()
    for i, text in enumerate(texts):
        words = text.split()
        for n in notices:
            t = n.text.split()
            for k in range(len(words)):
                block = set(words[k: k + len(t)])
                if len(block & set(t)) >= 0.8 * len(t) and set(n.needs.split()) <= block and not set(n.without.split()) & block:
                    expected.add((i, n.label, len(block & set(t)) / len(t)))
    found, matches = licenses.license_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), {}, notices)
    assert {(r["doc_id"], r["label"], r["containment"]) for r in found.join(matches, "row").collect()} == expected


def test_places_of_a_shared_token_limit_the_overlap(spark):
    # The shared token comes first in one list and last in the other, so they can share no other.
    row = spark.range(1).select(*[licenses.most_shared(*map(F.lit, p)) for p in ((0, 5, 4, 5), (0, 5, 0, 5), (2, 5, 1, 4))]).first()
    assert tuple(row) == (1, 5, 4)


def test_long_repetitive_notice_is_searched(spark):
    docs = spark.createDataFrame([(1, "all rights reserved ")], "doc_id long, text string").select("doc_id", F.repeat("text", 600_000).alias("text"))
    texts, matches = licenses.license_matches(docs)
    assert texts.first()["n_words"] == 1_800_000 and matches.select("label").distinct().count() == 1


def test_language_model_tells_held_out_texts_apart():
    text = lambda alphabet, seed: " ".join("".join(random.Random(seed * 99 + i).choices(alphabet, k=5)) for i in range(30))
    alphabets = {"one": "abcdefgh", "two": "defghijk", "three": "éèüabcij"}
    model = language.train([(text(a, i), k) for k, a in alphabets.items() for i in range(60)])
    assert all(model.predict(text(a, i))[0] == k for k, a in alphabets.items() for i in range(900, 930))
    assert [model.predict(t)[0] for t in (None, "", "12 %")] == ["und"] * 3


def test_long_texts_count_each_ngram_once(monkeypatch):
    text = words(300, 12)
    whole = Counter(np.concatenate(list(language.ngram_buckets(text))).tolist())
    monkeypatch.setattr(language, "STRETCH", 50)
    assert Counter(np.concatenate(list(language.ngram_buckets(text))).tolist()) == whole


def test_language_column_covers_odd_texts(docs, empty):
    model = language.train([("aaa bbb", "x"), ("ccc ddd", "y")] * 12)
    got = {r["doc_id"]: r["language"]["lang_pred"] for r in language.identify(docs, model).collect()}
    assert {i * 3 for i, t in enumerate(odd_texts()) if not language.has_letter(t)} == {k for k, v in got.items() if v == "und"}
    assert language.identify(empty, language.train([])).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [(1, "http://A.org/p/?b=2&a=1", 100, "response", {"ETag": '"x"', "Content-Type": "t", "Age": "1"}, "old"),
            (2, "https://a.org/p?a=1&b=2&utm_source=z#top", 200, "revisit", {"etag": 'W/"x"', "age": "7", "content-type": "u"}, None),
            (3, "http://a.org/p?a=1&b=2", 90_000, "response", {"ETag": '"y"'}, "new"),
            (4, "http://a.org/p?a=1&b=2", 90_000, "revisit", {"etag": '"x"'}, None),
            (5, "http://a.org/p?a=1&b=2", 200_000, "revisit", {"etag": '"x"'}, None),
            (6, "http://b.org", 5, "revisit", None, None), (7, None, 5, "revisit", {}, None)]
    records = spark.createDataFrame(rows, "record_id long, url string, s long, kind string, headers map<string,string>, payload string")
    got = {r["record_id"]: r for r in revisits.resolve_revisits(records.withColumn("fetched", F.timestamp_seconds("s"))).collect()}
    assert {k: (r["refers_to"], r["outcome"], r["payload"]) for k, r in got.items()} == {
        2: (1, "resolved", "old"), 4: (1, "resolved", "old"), 5: (3, "changed", None), 6: (None, "no response", None),
        7: (None, "no response", None)}
    assert got[2]["headers"] == {"etag": 'W/"x"', "content-type": "t", "age": "7"}


def test_revisits_keep_pages_apart_and_need_a_validator(spark):
    """Made-up captures: two branches of one file, and answers that share no validator."""
    day = "Mon, 01 Jan 2024 00:00:00 GMT"
    rows = [(1, "http://a.org/f?ref=main", 10, "response", {"ETag": "m"}, "main"), (2, "http://a.org/f?ref=dev", 20, "revisit", {"ETag": "m"}, None),
            (3, "http://b.org", 10, "response", {"ETag": "x", "Last-Modified": day}, "b"), (4, "http://b.org", 20, "revisit", {}, None),
            (5, "http://b.org", 20, "revisit", {"last-modified": day}, None), (6, "http://b.org", 20, "revisit", {"etag": "y", "last-modified": day}, None)]
    records = spark.createDataFrame(rows, "record_id long, url string, s long, kind string, headers map<string,string>, payload string")
    got = revisits.resolve_revisits(records.withColumn("fetched", F.timestamp_seconds("s"))).collect()
    assert {(r["record_id"], r["refers_to"], r["outcome"], r["payload"]) for r in got} == {
        (2, None, "no response", None), (4, 3, "unconfirmed", None), (5, 3, "resolved", "b"), (6, 3, "changed", None)}


def test_revisits_with_missing_or_repeated_ids_give_one_row_each(spark):
    """Made-up captures."""
    rows = [(1, "http://a.org", 10, "response", {"ETag": "x"}, "a"), (1, "http://a.org", 10, "response", {"ETag": "x"}, "a"),
            (1, "http://b.org", 10, "response", {"ETag": "y"}, "b"), (None, "http://c.org", 10, "response", {"ETag": "z"}, "c"),
            (2, "http://a.org", 20, "revisit", {"ETag": "x"}, None), (2, "http://a.org", 20, "revisit", {"ETag": "x"}, None),
            (2, "http://b.org", 20, "revisit", {"ETag": "y"}, None), (None, "http://a.org", 30, "revisit", {"ETag": "w"}, None),
            (None, "http://c.org", 30, "revisit", {"ETag": "z"}, None), (None, "http://d.org", 30, "revisit", None, None),
            (3, None, 10, "response", None, "no URL"), (4, None, 30, "revisit", None, None),
            (5, "http://e.org", None, "response", None, "no time"), (6, "http://e.org", 30, "revisit", None, None)]
    records = spark.createDataFrame(rows, "record_id long, url string, s long, kind string, headers map<string,string>, payload string")
    got = revisits.resolve_revisits(records.withColumn("fetched", F.timestamp_seconds("s"))).collect()
    assert Counter((r["record_id"], r["canonical_url"], r["refers_to"], r["outcome"], r["payload"]) for r in got) == {
        (2, "a.org", 1, "resolved", "a"): 2, (2, "b.org", 1, "resolved", "b"): 1, (None, "a.org", 1, "changed", None): 1,
        (None, "c.org", None, "resolved", "c"): 1, (None, "d.org", None, "no response", None): 1,
        (4, None, None, "no response", None): 1, (6, "e.org", None, "no response", None): 1}


def test_fingerprints_and_groups_equal_brute_force(spark, docs, empty):
    def slow(text: str | None) -> int:
        w = plain(text).encode().lower().split()
        runs = [b" ".join(w[i: i + 3]) for i in range(len(w) - 2)] or ([b" ".join(w)] if w else [])
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i * 3: slow(t) for i, t in enumerate(odd_texts())}
    group = {i: min(j for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    got = simhash.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: r["fp"] % 2 ** 64 for r in got} == prints
    assert {r["doc_id"]: r["component_id"] for r in got} == group
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert {r["doc_id"] for r in simhash.one_per_group(docs).collect()} == set(group.values())


def test_close_fingerprints_miss_no_pair(spark):
    r = random.Random(4)
    points = {r.getrandbits(64) for _ in range(60)}
    for p in list(points):
        for bits in range(1, 6):
            points.add(p ^ sum(1 << b for b in r.sample(range(64), bits)))
    points = sorted(points)
    links = simhash.close_fingerprints(spark.createDataFrame([(p - (p >> 63 << 64),) for p in points], "fp long"))
    linked = [(a % 2 ** 64, b % 2 ** 64) for a, b in links.collect()]
    assert all((a ^ b).bit_count() <= 3 for a, b in linked)

    def roots(pairs) -> dict:
        root = {p: p for p in points}
        def find(x):
            while root[x] != x:
                x = root[x]
            return x
        for a, b in pairs:
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        return {p: find(p) for p in points}

    assert roots(linked) == roots([(a, b) for a in points for b in points if a < b and (a ^ b).bit_count() <= 3])


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    got = components.connected_components(links.unionByName(links)).collect()
    assert len(got) == 201 and {r["root"] for r in got} == {0}


def test_repeated_passages_are_cut_exactly(docs, empty):
    texts = {i * 3: plain(t).encode() for i, t in enumerate(odd_texts())}
    first: dict[bytes, int] = {}
    for i, data in texts.items():
        for k in range(len(data) - 49):
            first.setdefault(data[k: k + 50], i)
    found = {r["doc_id"]: bytes(r["found"]) for r in passages.repeated_spans(docs).collect()}
    for i, data in texts.items():
        gone = set()
        for k in range(len(data) - 49):
            if first[data[k: k + 50]] < i:
                gone |= set(range(k, k + 50))
        kept, removed, _ = passages.cut_out(data, found.get(i))
        assert kept == bytes(b for k, b in enumerate(data) if k not in gone) and removed == len(gone)
    rest = passages.without_repeats(docs)
    assert rest.columns == docs.columns and rest.count() == docs.count()
    assert passages.without_repeats(empty).count() == 0


def test_a_passage_that_many_documents_share_travels_once():
    """Made-up stretches of 10 bytes: copies, one that differs inside, one of another length, and two of one document."""
    texts = [b"abcdefghij", b"abcdefghij", b"abcdXfghij", b"abcdefghij", b"abcdefghi", b"abcdefghij", b"abcdXfghij"]
    documents = np.array([4, 2, 9, 7, 8, 2, 1])
    length = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    got = passages.settled_here(data, documents, np.zeros(7, np.uint64), np.cumsum(length) - length, length)
    # The fifth byte is no outer one here, so all are compared with document 1's, which none but document 9's equals.
    assert got.tolist() == [False, False, True, False, False, False, False]
    got = passages.settled_here(data, documents, np.arange(7, dtype=np.uint64) // 6, np.cumsum(length) - length, length)
    assert got.tolist() == [True, False, False, True, False, False, False]
    none = np.zeros(0, np.int64)
    assert len(passages.settled_here(data, none, none.astype(np.uint64), none, none)) == 0


def test_passage_in_a_third_of_all_documents_is_cut(spark):
    """Made-up documents around one passage, whole copies among them."""
    shared = words(40, 77)
    texts = [words(12, i) + (shared if i % 3 == 0 else "") + words(9, i % 50) for i in range(1500)]
    got = passages.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4))
    kept, earlier = {r["doc_id"]: r["text"] for r in got.collect()}, set()
    for i, text in enumerate(texts):
        data = text.encode()
        runs = [data[k: k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, run in enumerate(runs) if run in earlier for j in range(50)}
        assert kept[i] == bytes(b for k, b in enumerate(data) if k not in gone).decode("utf-8", "ignore")
        earlier.update(runs)


def test_passages_that_differ_in_a_number_stay(spark):
    """Made-up texts: the same passage with one number or another, at each alignment."""
    texts = [words(12, 40 + i)[: 30 + i % 4] + f" {n} " + words(12, 50 + i)[:30] for i in range(4) for n in (123, 211)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["text"] for r in passages.without_repeats(docs).orderBy("doc_id").collect()] == texts


def test_passages_of_documents_with_missing_or_shared_ids(spark, tmp_path):
    a, b, c, d, shared = (words(30, 70 + i) for i in range(5))
    rows = [(1, a), (1, b + "1" + shared), (2, shared + "2" + c), (None, shared + "3" + d), (None, shared + "3" + d), (None, a)]
    left = [(1, a), (1, b + "1" + shared), (2, "2" + c), (None, "3" + d), (None, ""), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert Counter((r["doc_id"], r["text"]) for r in passages.without_repeats(docs).collect()) == Counter(left)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert Counter((r["doc_id"], r["kept_sha256"]) for r in passages.document_passages(spark, str(tmp_path)).collect()) == Counter(
        (i, hashlib.sha256(t.encode()).hexdigest()) for i, t in left)


def test_runs_with_equal_hashes_are_compared(monkeypatch):
    hashes, attempts = passages._run_hashes, []

    def poor(data, length, attempt=0):
        attempts.append(attempt)
        return hashes(data, length, attempt) % np.uint64(7 if attempt < 2 else 1 << 63)

    monkeypatch.setattr(passages, "_run_hashes", poor)
    texts = [words(40, 60).encode()[:90], words(40, 61).encode()[:90], words(40, 60).encode()[5:80]]
    columns = ([7, 8, 9], [0, 10, 20], [len(t) for t in texts])
    about = b"".join(np.array(c, kind).tobytes() for c, kind in zip(columns, passages._ABOUT, strict=True))
    table = pa.table({"about": [zstandard.compress(about)], "bytes": [zstandard.compress(b"".join(texts))]})
    documents, spans = passages.repeated_runs(table, 50)
    assert documents.tolist() == [9] and spans.tolist() == [(20, 95)] and max(attempts) == 2


def test_long_texts_are_searched_in_stretches(spark, monkeypatch):
    monkeypatch.setattr(passages, "STRETCH", 500)
    text = words(2000, 8).encode()
    for cut in (text, text[1234:]):
        pieces = [(np.asarray(places)[a.text] + a.first - a.begins[a.text], np.asarray(places)[a.text] + a.last - a.begins[a.text])
                  for _, places, parts in passages._stretches(__import__("pyarrow").array([cut]), 50) for a in [passages.Anchors(parts, 50)]]
        runs = [k for first, last in pieces for f, e in zip(first, last, strict=True) for k in range(f, e + 1)]
        assert sorted(runs) == list(range(len(cut) - 49))


def test_toxicity_gradients_and_held_out_accuracy(docs, empty):
    model = toxicity.Network([b"ab", b"cd"])
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    given = ([b"ab", b"xy", b"cd"], np.array([[1, 2, 0, 3], [3, 3, 1, 0]]), np.array([1, 0]), np.array([0.5, 0.7]))
    for name, gradient in model.gradients(*given)[1].items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        value, loss = model.p[name][at], []
        for step in (1e-4, -1e-4):
            model.p[name][at] = value + step
            loss.append(model.gradients(*given)[0])
        model.p[name][at] = value
        assert (loss[0] - loss[1]) / 2e-4 == pytest.approx(gradient[at], rel=0.02, abs=1e-5)
    insults = ["zounds", "knave", "varlet"]
    text = lambda i: words(90, i) + (f" {insults[i % 3]} {insults[i // 2 % 3]} " if i % 4 == 0 else " ") + words(60, i + 10_000)
    model = toxicity.train([(text(i), int(i % 4 == 0)) for i in range(600)])
    scores = model.score([text(i) for i in range(1000, 1200)])
    assert ((scores >= 0.3) == (np.arange(1000, 1200) % 4 == 0)).mean() > 0.95
    odd = [r[0] for r in docs.select(toxicity.toxicity(F.col("text"), model)).collect()]
    assert len(odd) == docs.count() and all(0 <= s <= 1 for s in odd)
    assert toxicity.clean_documents(empty, toxicity.train([])).count() == 0


def test_nearest_vectors_equal_brute_force(spark):
    r = np.random.default_rng(1)
    vectors = r.integers(-90, 90, (300, 12))
    vectors[40:60] = vectors[3]  # ties
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    got = [tuple(x) for x in topk.top_k(table.where("vec_id % 9 = 0"), table).orderBy("query_id", "rank").collect()]
    expected = []
    for q in range(0, 300, 9):
        order = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(300) if i != q)[:5]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(order)]
    assert got == expected
    assert topk.top_k(table.where("vec_id = 1"), table.where("vec_id < 3")).count() == 2
    assert topk.top_k(table.limit(0), table).count() == 0


def test_vectors_meet_those_of_their_own_length(spark):
    rows = [(1, [1, 2]), (2, [3, 4]), (3, [5, 6, 7]), (4, [1, 1, 1]), (5, None), (None, [9, 9]), (6, []), (7, [])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = topk.top_k(table, table).orderBy("query_id").collect()
    assert [tuple(r) for r in got] == [(1, 1, 2, 11), (2, 1, 1, 11), (3, 1, 4, 18), (4, 1, 3, 18), (6, 1, 7, 0), (7, 1, 6, 0)]


def test_bounds_end_the_reading_of_sorted_lists():
    """Directions without any order, the hardest case, in several lists."""
    r = np.random.default_rng(3)
    vectors, ids = np.floor(r.standard_normal((9000, 48)) * 40).astype(np.int64), np.arange(9000)[::-1]
    found = topk.best_in_block(ids[:50], vectors[:50], ids, vectors, 3)
    scores = vectors[:50] @ vectors.T
    expected = [(ids[q], ids[i], scores[q, i]) for q in range(50) for i in [i for i in np.lexsort((ids, -scores[q])) if i != q][:3]]
    assert [*found[["query_id", "vec_id", "score"]].itertuples(index=False, name=None)] == expected
    assert found["read"].max() < 0.9 and found["read"].mean() < 0.8


def test_repetition_equals_counted_windows(docs, empty):
    got = {r["doc_id"]: r["r"] for r in docs.select("doc_id", repetition.repetition(F.col("text")).alias("r")).collect()}
    for i, text in enumerate(odd_texts()):
        w = re.findall(r"[^\x20\x09-\x0D]+", plain(text))
        windows = [tuple(w[k: k + 8]) for k in range(len(w) - 7)]
        often = Counter(windows)
        covered = {k + j for k, x in enumerate(windows) if often[x] > 1 for j in range(8)}
        longest = max((n for n in range(8, len(w)) if len({tuple(w[k: k + n]) for k in range(len(w) - n + 1)}) < len(w) - n + 1),
                      default=0) if len(w) < 400 else 0
        r = got[i * 3]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["longest_repeat"]) == (len(w), sum(map(len, w)), len(covered), longest)
    assert empty.select(repetition.repetition(F.col("text"))).count() == 0


def test_longest_repeats_equal_comparing_all_positions():
    """Made-up texts over few words, with periods and short ends."""
    r = np.random.default_rng(6)
    texts = [r.integers(0, 3, n) for n in (0, 1, 7, 60, 90)] + [np.tile([1, 2, 1], 30), np.zeros(50, int), np.tile([0] * 9 + [1], 6)]
    for least in (1, 5, 8):
        expected = []
        for t in texts:
            for i in range(len(t)):
                shared = [next((k for k in range(len(t) - max(i, j)) if t[i + k] != t[j + k]), len(t) - max(i, j)) for j in range(len(t)) if j != i]
                expected.append(max([n for n in shared if n >= least], default=0))
        flat, number = np.concatenate(texts).astype(np.int64), np.repeat(np.arange(len(texts)), list(map(len, texts)))
        assert repetition.longest_repeats(flat, number, least).tolist() == expected


def test_packed_pieces_restore_every_document(spark, docs, empty):
    folder = os.environ["TOKENIZER_DIR"]
    ranks = packing.read_ranks(spark, f"{folder}/byte_bpe_50k.tiktoken")
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    extra = docs.unionByName(spark.createDataFrame([(1000, "one<|endoftext|> two", None, 0)], SCHEMA))
    got = packing.pack(packing.pieces(extra, ranks, 64), 64).toPandas()
    for i, text in [*((i * 3, t) for i, t in enumerate(odd_texts())), (1000, "one<|endoftext|> two")]:
        ids = np.array([*tokenizer.encode(plain(text), add_special_tokens=False).ids, 0], "<u4")
        own = got[got["doc_id"] == i].sort_values("piece")
        assert own["length"].sum() == len(ids) and (own["length"].iloc[1:] == 64).all()
        assert [zlib.crc32(ids[s: s + n].tobytes()) for s, n in zip(own["start"], own["length"], strict=True)] == own["ids_crc32"].tolist()
    for _, rows in got.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]] and rows["length"].sum() <= 64
    assert got["sequence_id"].nunique() <= np.ceil(got["length"].sum() / 64) + 3
    assert packing.pack(packing.pieces(empty, ranks)).count() == 0


def test_very_long_white_space_is_packed(spark):
    folder = os.environ["TOKENIZER_DIR"]
    ranks = packing.read_ranks(spark, f"{folder}/byte_bpe_50k.tiktoken")
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    mixed = "".join(t for t in odd_texts() if t) + "it's 12<|endoftext|> \x00\x1f\xad ü"
    texts = [mixed + " " * 1_500_000 + mixed, "\n" * 1_500_000]
    got = packing.pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks, 1 << 22).collect()
    ids = [np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 0], "<u4") for t in texts]
    assert {r["doc_id"]: (r["length"], r["ids_crc32"]) for r in got} == {
        i: (len(x), zlib.crc32(x.tobytes())) for i, x in enumerate(ids)}


def test_digest_of_removed_text_is_stable():
    kept, removed, spans = passages.cut_out(b"0123456789", np.array([(2, 4), (3, 5), (7, 8)], passages.SPAN).tobytes())
    assert (kept, removed, spans) == (b"015689", 4, 2) and len(hashlib.sha256(kept).hexdigest()) == 64
