"""Every column of the jobs over whole tables, against plain Python over a table with nulls, copies and odd texts."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from tokenizers import Tokenizer

from tests.conftest import data_dir
from vitrine.llm import language, licenses, mixing, packing, passages, repetition, simhash, topk, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def folder(data_root):
    return data_dir(data_root, "odd")


@pytest.fixture(scope="module")
def documents(folder) -> pd.DataFrame:
    table = pd.read_parquet(f"{folder}/documents.parquet").set_index("doc_id").sort_index()
    return table.assign(text=[t if isinstance(t, str) else None for t in table["text"]],
                        source=[s if isinstance(s, str) else None for s in table["source"]])


def by_id(frame, columns: str, documents: pd.DataFrame) -> pd.DataFrame:
    """The job's rows in order of their ids, one for each document and with exactly these columns."""
    rows = frame.toPandas()
    assert [*rows.columns] == ["doc_id", *columns.split()]
    rows = rows.set_index("doc_id").sort_index()
    assert rows.index.tolist() == documents.index.tolist()
    return rows


def remainders(documents: pd.DataFrame, divisor: int) -> list[int]:
    return [zlib.crc32(str(i).encode()) % divisor for i in documents.index]


def test_mix(spark, folder, documents):
    got = by_id(mixing.mixed_documents(spark, folder), "size source_size target taken", documents)
    size = pd.Series([len(WORD.findall(t or "")) for t in documents["text"]], documents.index)
    source = documents["source"].fillna("\U0010ffff")  # last in code point order
    totals = size.groupby(source).sum()
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(totals.index))}
    targets, free = {}, dict(totals)
    while free:
        left, weight = size.sum() - sum(targets.values()), sum(weights[s] for s in free)
        full = [s for s in free if left * weights[s] / weight > 3 * totals[s]]
        targets |= {s: 3.0 * totals[s] for s in full} if full else {s: left * weights[s] / weight for s in free}
        free = {s: n for s, n in free.items() if s not in targets}
    assert got["size"].tolist() == size.tolist() and got["source_size"].tolist() == source.map(totals).tolist()
    assert got["target"].to_numpy() == pytest.approx(source.map(targets).to_numpy())
    assert (got["taken"] <= 3 * size).all()
    missed = got["taken"].groupby(source).sum() - pd.Series(targets)
    assert (missed.abs() <= size.groupby(source).max()).all()


def test_licenses(spark, folder, documents):
    got = by_id(licenses.license_labels(spark, folder), "n_words n_base first_word last_word base_labels labels score", documents)
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for text, row in zip(documents["text"], got.itertuples(), strict=True):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words))
                  if words[i: i + len(phrase.split())] == phrase.split()]
        base, labels = {label for _, label in places}, row.labels.split(",") if row.labels else []
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(sorted(base)))
        assert [row.first_word, row.last_word] == [f(places)[0] for f in (min, max)] if places else pd.isna([row.first_word, row.last_word]).all()
        assert base <= set(labels) and labels == sorted(set(labels)) and 0 <= row.score <= 1
    assert got["n_base"].sum() > 0


def test_languages(spark, folder, documents):
    got = by_id(language.document_languages(spark, folder), "held_out lang_pred score accepted", documents)
    known = [isinstance(x, str) for x in documents["lang"]]
    lettered = [any(c.isalpha() for c in t or "") for t in documents["text"]]
    assert got["held_out"].tolist() == [r == 0 for r in remainders(documents, 5)] and got["score"].between(0, 1).all()
    assert (got["lang_pred"] != "und").tolist() == lettered
    assert set(got["lang_pred"]) <= {*documents["lang"][known], "und"}
    judged = got["held_out"] & known & lettered
    assert (got["lang_pred"] == documents["lang"])[judged].mean() > 0.9


def test_near_copies(spark, folder, documents):
    got = by_id(simhash.document_components(spark, folder), "fingerprint component_id", documents)
    prints = []
    for text in documents["text"]:
        words = WORD.findall((text or "").translate(LOWER))
        runs = [" ".join(words[i: i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(r.encode(), 42) for r in runs], "<u8")
        ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
        prints.append(sum(1 << b for b in range(64) if 2 * int(ones[b]) > len(runs)))
    assert got["fingerprint"].tolist() == [f"{p:016x}" for p in prints]
    values, ids = np.array(prints, np.uint64), documents.index.to_numpy()
    close = np.bitwise_count(values[:, None] ^ values[None, :]) <= 3
    root, before = ids.copy(), None
    while before is None or (root != before).any():
        before, root = root, np.where(close, root[None, :], ids.max()).min(axis=1)
    assert got["component_id"].tolist() == root.tolist()


def test_repeated_passages(spark, folder, documents):
    got = by_id(passages.document_passages(spark, folder), "n_bytes n_removed n_spans kept_sha256", documents)
    earlier: set[bytes] = set()
    for text, row in zip(documents["text"], got.itertuples(), strict=True):
        data = (text or "").encode()
        runs = [data[k: k + 50] for k in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, int)
        for k, run in enumerate(runs):
            if run in earlier:
                gone[k] += 1
                gone[k + 50] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        spans = int(np.count_nonzero(np.diff(np.concatenate([[False], gone]).astype(int)) == 1))
        assert tuple(row)[1:] == (len(data), gone.sum(), spans, hashlib.sha256(kept).hexdigest())
        earlier.update(runs)


def test_toxicity(spark, folder, documents):
    got = by_id(toxicity.document_toxicity(spark, folder), "held_out score predicted", documents)
    assert got["held_out"].tolist() == [r == 2 for r in remainders(documents, 4)]
    assert got["score"].between(0, 1).all() and (got["predicted"] == (got["score"] >= 0.3)).all()


def test_nearest_vectors(spark, folder):
    table = pd.read_parquet(f"{folder}/embeddings.parquet")
    whole = [v is not None and np.isfinite(np.array(v, float)).all() for v in table["embedding"]]
    ids = table["vec_id"][whole].to_numpy()
    vectors = np.floor(256 * np.stack(table["embedding"][whole]).astype(float)).astype(np.int64)
    expected = []
    for query in np.flatnonzero(ids % 50 == 0):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[query]][:5]
        expected += [(ids[query], rank, ids[i], scores[i]) for rank, i in enumerate(best, 1)]
    got = topk.nearest_embeddings(spark, folder).orderBy("query_id", "rank")
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert [tuple(r) for r in got.collect()] == sorted(expected)


def test_repetition(spark, folder, documents):
    got = repetition.document_repetition(spark, folder).toPandas().set_index("doc_id").sort_index()
    assert got.index.tolist() == documents.index.tolist()
    for text, row in zip(documents["text"], got.itertuples(), strict=True):
        words = WORD.findall(text or "")
        windows = [tuple(words[k: k + 8]) for k in range(len(words) - 7)]
        often = Counter(windows)
        repeated = len({k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(8)})
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated)
        assert row.base_failed == (len(words) < 20 or 100 * repeated > 30 * len(words)) and not (row.base_failed and row.kept)
    assert got["kept"].any()


def test_packing(spark, folder, documents):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    got = packing.packed_documents(spark, folder).toPandas().sort_values(["doc_id", "piece"])
    assert {*got.columns} >= {"doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"}
    pieces = dict(iter(got.groupby("doc_id")))
    assert pieces.keys() == {*documents.index}
    for doc_id, text in documents["text"].items():
        ids, own = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"), pieces[doc_id]
        assert own["piece"].tolist() == [*range(-(-len(ids) // 2048))] and own["length"].sum() == len(ids)
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]] and (own["length"].iloc[1:] == 2048).all()
        assert own["ids_crc32"].tolist() == [zlib.crc32(ids[s: s + n].tobytes()) for s, n in zip(own["start"], own["length"], strict=True)]
    for _, rows in got.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]] and rows["length"].sum() <= 2048
    assert got["sequence_id"].nunique() <= 1.05 * got["length"].sum() / 2048 + 1
