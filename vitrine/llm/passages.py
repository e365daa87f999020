"""Removal of long passages that an earlier document already holds, by a family of sorted suffix levels.

A passage counts from ``least`` bytes on.  Comparing all suffixes of a corpus would move many times its size, so
suffixes are sampled: in every run of ``least`` bytes, the 20 bytes with the smallest hash are its anchor.  Equal runs
have equal anchors, so whatever two documents share starts at a common anchor in both.

1. Documents arrive in batches.  Each batch sorts its anchors, and these arrays enter a family of levels: levels of
   about equal size are merged, so that each entry is merged a logarithmic number of times.  A level knows the first
   and last document of each key; where these differ, the anchor is shared.
2. Around shared anchors alone, all runs of ``least`` bytes enter such a family in turn.  A run whose first document
   comes before the one at hand is removed there.  Runs are found by hash and compared byte for byte.  Where documents
   read together share such a stretch whole, only the first one's is sent; the others are settled on the spot.
3. The removed runs are united per document and cut out of its bytes.

Both families are split by key into parts of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import materialized, read_table
from vitrine.operators.ordering import number_rows

ANCHOR = 20
#: Each part of the key space serves about this many bytes of text.
BYTES_PER_PART = 8 << 20
#: Texts are hashed together in stretches of about this many bytes, each byte of which needs about 100 in memory.
STRETCH = 1 << 20
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
#: The low bits that hold a position in a stretch while anchors are chosen.
PLACE_BITS = 22


def _run_hashes(data: np.ndarray, length: int, attempt: int = 0) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes from each position, built from hashes of halves.

    Each step has an odd factor that is independent of the others, so that changes of several bytes do not cancel out.
    Every ``attempt`` has other factors.
    """
    factors = np.random.default_rng(attempt).integers(1 << 63, size=(2, 64), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    powers, size = {1: data.astype(np.uint64) + np.uint64(1)}, 1
    while size * 2 <= length:
        h = powers[size]
        powers[size * 2] = h[:-size] * factors[0, size.bit_length()] + h[size:]
        size *= 2
    total, done = powers[size], size
    while done < length:
        size = max(s for s in powers if done + s <= length)
        n = len(data) - done - size + 1
        total = total[:n] * factors[1, size.bit_length()] + powers[size][done: done + n]
        done += size
    total = (total ^ (total >> np.uint64(32))) * _ODD[2]
    return total ^ (total >> np.uint64(29))


class Anchors:
    """The anchors of a batch of texts laid end to end: key, text number, and the runs from ``first`` to ``last``."""

    def __init__(self, texts: list, least: int) -> None:
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([len(t) for t in texts])
        self.begins = self.ends - [len(t) for t in texts]
        n = len(self.data) - least + 1
        if n <= 0:
            self.key = np.zeros(0, np.uint64)
            self.text = self.first = self.last = np.zeros(0, np.int64)
            return
        hashes = _run_hashes(self.data, ANCHOR)
        low = np.uint64((1 << PLACE_BITS) - 1)
        smallest = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        width, span = least - ANCHOR + 1, 1
        while span * 2 <= width:
            smallest, span = np.minimum(smallest[:-span], smallest[span:]), span * 2
        if span < width:
            smallest = np.minimum(smallest[: n], smallest[width - span: width - span + n])
        place = (smallest[:n] & low).astype(np.int64)
        owner = np.repeat(np.arange(len(texts)), [max(len(t) - least + 1, 0) for t in texts])
        # Runs that would cross from one text into the next do not count.
        runs = np.arange(len(owner)) + np.repeat(
            self.begins - np.concatenate([[0], np.cumsum([max(len(t) - least + 1, 0) for t in texts])[:-1]]),
            [max(len(t) - least + 1, 0) for t in texts])
        place = place[runs]
        new = np.flatnonzero(np.concatenate([[True], (np.diff(place) != 0) | (np.diff(owner) != 0)])) if len(
            runs) else np.zeros(0, np.int64)
        self.first, self.last = runs[new], runs[np.append(new[1:], len(runs))[: len(new)] - 1]
        self.text = owner[new]
        key = hashes[place[new]] * _ODD[3]
        self.key = key ^ (key >> np.uint64(31))


class SuffixLevels:
    """Sorted keys with the first and last document of each, as levels that merge when they are of similar size."""

    def __init__(self, batch: int = 1 << 18) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.batch, self.waiting, self.size = batch, [], 0

    @staticmethod
    def _merged(keys: np.ndarray, low: np.ndarray, high: np.ndarray,
                kind: str = "quicksort") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(keys, kind=kind)
        keys, low, high = keys[order], low[order], high[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        return keys[first], np.minimum.reduceat(low, first), np.maximum.reduceat(high, first)

    def add(self, keys: np.ndarray, documents: np.ndarray) -> None:
        """Take in some entries; every ``batch`` of them is sorted into a level of its own."""
        self.waiting.append((keys, documents))
        self.size += len(keys)
        if self.size >= self.batch:
            self.settle()

    def settle(self) -> None:
        if self.size:
            keys, documents = (np.concatenate(x) for x in zip(*self.waiting, strict=True))
            self.levels.append(self._merged(keys, documents, documents))
        self.waiting, self.size = [], 0
        while len(self.levels) > 1 and len(self.levels[-2][0]) <= 2 * len(self.levels[-1][0]):
            self._merge_last()

    def _merge_last(self) -> None:
        a, b = self.levels.pop(), self.levels.pop()
        # A stable sort finds the two sorted levels and merges them.
        self.levels.append(self._merged(*(np.concatenate(x) for x in zip(b, a, strict=True)), kind="stable"))

    def keep_shared(self, shift: int) -> np.ndarray:
        """Keep only keys whose first and last entry differ above the low ``shift`` bits; returns their first entries."""
        self.settle()
        while len(self.levels) > 1:
            self._merge_last()
        for keys, low, high in self.levels:
            shared = low >> shift < high >> shift
            self.levels = [(keys[shared], low[shared], high[shared])] if shared.any() else []
            return low[shared]
        return np.zeros(0, np.int64)

    def bounds(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last document over all levels for each of ``keys``."""
        self.settle()
        top, order = np.iinfo(np.int64), np.argsort(keys)
        keys = keys[order]  # sorted keys walk through a level instead of jumping about in it
        low, high = np.full(len(keys), top.max), np.full(len(keys), top.min)
        for level, least, most in self.levels:
            at = np.minimum(np.searchsorted(level, keys), len(level) - 1)
            hit = level[at] == keys
            low = np.where(hit, np.minimum(low, least[at]), low)
            high = np.where(hit, np.maximum(high, most[at]), high)
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return low[back], high[back]


def _stretches(texts: pa.Array, least: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[pa.Buffer]]]:
    """The texts in stretches of bounded size: each piece's row, its place in the text, and its bytes.

    Longer texts are cut into pieces that overlap, so that every run of ``least`` bytes lies in exactly one.
    """
    rows, places, pieces, size = [], [], [], 0
    for row in range(len(texts)):
        text = texts[row].as_buffer() if texts[row].is_valid else b""
        for place in range(0, max(len(text) - least + 1, 1), STRETCH):
            piece = memoryview(text)[place: place + STRETCH + least - 1]
            if pieces and size + len(piece) > STRETCH + least:
                yield np.array(rows), np.array(places), pieces
                rows, places, pieces, size = [], [], [], 0
            rows.append(row)
            places.append(place)
            pieces.append(piece)
            size += len(piece)
    if pieces:
        yield np.array(rows), np.array(places), pieces


def _by_part(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(part, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else ():
        yield int(part[rows[0]]), rows


def _per_document(documents: np.ndarray, values: np.ndarray) -> pa.Table:
    """One row per document with its values as bytes."""
    order = np.argsort(documents, kind="stable")
    documents, values = documents[order], np.ascontiguousarray(values[order])
    first = np.flatnonzero(np.concatenate([[True], documents[1:] != documents[:-1]])) if len(order) else order
    offsets = np.append(first, len(order)).astype(np.int64) * values.itemsize
    found = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(values)])
    return pa.table({"doc_id": pa.array(documents[first], pa.int64()), "found": found.cast(pa.binary())})


#: Stands for a missing id, so that joins by id need no test for null and can share one shuffle of the texts.
NO_ID = -(1 << 63)


def keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")


SPAN = np.dtype([("start", "<u4"), ("end", "<u4")])
PACKED = "bucket long, ids binary, values binary"
#: What goes with the bytes around an anchor, column by column: document, place in its text, number of bytes.
_ABOUT = ("<i8", "<u4", "<u2")


def _to_buckets(documents: np.ndarray, values: np.ndarray, buckets: np.uint64) -> pa.Table:
    """Values and their documents, packed by bucket of documents: far fewer rows than one for each document."""
    bucket = (documents.astype(np.uint64) * _ODD[0] >> np.uint64(33)) % buckets
    rows = [{"bucket": b, "ids": documents[r].tobytes(), "values": values[r].tobytes()}
            for b, r in _by_part(bucket.astype(np.int64))]
    return pa.Table.from_pylist(rows, pa.schema({"bucket": pa.int64(), "ids": pa.binary(), "values": pa.binary()}))


def _from_buckets(packed: DataFrame, kind: np.dtype) -> DataFrame:
    """``doc_id, found``: one row per document with all its values as bytes."""
    def gather(table: pa.Table) -> pa.Table:
        read = lambda name, t: np.frombuffer(b"".join(table[name].to_pylist()), t)
        return _per_document(read("ids", np.dtype(np.int64)), read("values", kind))

    return packed.groupBy("bucket").applyInArrow(gather, "doc_id long, found binary")


def _surroundings(table: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bytes]]:
    """Row by row, the stretches around shared anchors: document, place in its text, length, and all bytes end to end."""
    for about, data in zip(table["about"], table["bytes"], strict=True):
        about = zstandard.decompress(about.as_buffer())
        n = len(about) // 14
        yield (*(np.frombuffer(about, kind, n, n * at).astype(np.int64) for kind, at in zip(_ABOUT, (0, 8, 12), strict=True)),
               zstandard.decompress(data.as_buffer()))


def _positions(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``begin``, ``begin + 1``, ... for each stretch of ``length`` positions."""
    return np.repeat(begin - np.cumsum(length) + length, length) + np.arange(length.sum())


def repeated_runs(table: pa.Table, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and spans of all runs in ``table`` that also stand in a document of smaller id there.

    Where different runs share a hash, all are hashed again with other factors, until each run found equals its
    first occurrence byte for byte.
    """
    return next(found for attempt in count() if (found := _runs_by_hash(table, least, attempt)) is not None)


def _runs_by_hash(table: pa.Table, least: int, attempt: int) -> tuple[np.ndarray, np.ndarray] | None:
    """As ``repeated_runs``, or None if a run differs from the first one with its hash."""
    seen, total = [np.zeros(0, np.int64)], 0
    for ids, _, length, _ in _surroundings(table):
        seen.append(np.unique(ids))
        total += int(length.sum())
    known = np.unique(np.concatenate(seen))
    # A run's entry is its document's rank and, in the low bits, its place among all bytes of the table.
    shift = total.bit_length()
    place_mask = (1 << shift) - 1

    # Runs are hashed again for the second look.  Kept, those of a very common passage would fill the memory;
    # so it costs a level entry for each distinct run, and its places stay compressed.
    def all_runs() -> Iterator[tuple[np.ndarray, ...]]:
        base = 0
        for ids, first, length, data in _surroundings(table):
            hashes = _run_hashes(np.frombuffer(data, np.uint8), least, attempt)
            runs, begin = length - least + 1, np.cumsum(length) - length
            at = _positions(begin, runs)
            entries = (np.repeat(np.searchsorted(known, ids), runs) << shift) + at + base
            yield hashes[at], entries, at, np.repeat(first - begin, runs) + at, data
            base += len(data)

    levels = SuffixLevels()
    for keys, entries, *_ in all_runs():
        levels.add(keys, entries)
    originals = np.sort(levels.keep_shared(shift) & place_mask)

    # The bytes of first occurrences, by the place where each stretch of them begins.
    begins, lengths, texts, base = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [], 0
    for _, _, length, data in _surroundings(table):
        own = originals[slice(*np.searchsorted(originals, (base, base + len(data))))] - base
        begin = np.cumsum(length) - length
        used = np.unique(np.searchsorted(begin, own, "right") - 1)
        begins.append(begin[used] + base)
        lengths.append(length[used])
        texts.append(np.frombuffer(data, np.uint8)[_positions(begin[used], length[used])].tobytes())
        base += len(data)
    begins, lengths, text = np.concatenate(begins), np.concatenate(lengths), b"".join(texts)
    moved = np.cumsum(lengths) - lengths - begins

    documents, spans = [np.zeros(0, np.int64)], [np.zeros(0, SPAN)]
    for keys, entries, at, starts, data in all_runs() if len(originals) else ():
        low = levels.bounds(keys)[0]
        gone = low >> shift < entries >> shift
        if not gone.any():
            continue
        original, at, starts, ranks = low[gone] & place_mask, at[gone], starts[gone], entries[gone] >> shift
        original += moved[np.searchsorted(begins, original, "right") - 1]
        # Neighbouring runs whose first occurrences are neighbours too are compared in one go.
        head = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 1) | (np.diff(original) != 1)]))
        size = np.diff(np.append(head, len(at))) + least - 1
        for a, b, n in zip(at[head].tolist(), original[head].tolist(), size.tolist(), strict=True):
            if data[a: a + n] != text[b: b + n]:
                return None
        order = np.lexsort((starts, ranks))
        ranks, starts = ranks[order], starts[order]
        head = np.flatnonzero(np.concatenate([[True], (np.diff(ranks) != 0) | (np.diff(starts) > 1)]))
        tail = np.append(head[1:], len(order)) - 1
        documents.append(known[ranks[head]])
        spans.append(np.rec.fromarrays([starts[head], starts[tail] + least], dtype=SPAN))
    return np.concatenate(documents), np.concatenate(spans)


def settled_here(data: np.ndarray, documents: np.ndarray, keys: np.ndarray, begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Which stretches of ``data`` equal one of a smaller document among them, byte for byte.

    All their runs stand in an earlier document, and no other document needs them to know that of its own.  ``keys``
    only tells which stretches are worth comparing: those of equal key, length and outer bytes, with the first document's.
    """
    edges = np.zeros(len(keys), np.uint64)
    for i in range(4):
        edges = edges << np.uint64(16) | data[begin + i].astype(np.uint64) << np.uint64(8) | data[begin + length - 1 - i]
    order = np.lexsort((documents, edges, length, keys))
    new = np.concatenate([[True], np.any([np.diff(x[order]) != 0 for x in (keys, length, edges)], axis=0)])[: len(order)]
    leader = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = documents[order] > documents[leader]
    copy, leader, settled = order[later], leader[later], np.zeros(len(keys), bool)
    if len(copy):
        equal = data[_positions(begin[copy], length[copy])] == data[_positions(begin[leader], length[copy])]
        settled[copy] = np.logical_and.reduceat(equal, np.cumsum(length[copy]) - length[copy])
    return settled


def repeated_spans(docs: DataFrame, least: int = 50) -> DataFrame:
    """``doc_id, found``: for documents with repeated passages, their byte spans as packed (start, end) pairs.

    A byte is in a span if ``least`` bytes around it also stand in a document of smaller id.  Needs ``doc_id`` and
    ``text``.  Rows equal in ``doc_id`` count as one document, and rows without an id are neither searched nor found.
    """
    if least < ANCHOR:
        raise ValueError(f"passages must have at least {ANCHOR} bytes")
    texts = keyed_texts(docs)
    known = texts.where(F.col("doc_id") != NO_ID)
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = np.uint64(max(1, -(-size // BYTES_PER_PART)))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part_of in (batch.slice(i, 1 << 16) for i in range(0, len(batch), 1 << 16)):
                entries = []
                for rows, _, pieces in _stretches(part_of.column(1), least):
                    anchors = Anchors(pieces, least)
                    # 48 bits of the key and 16 of the row number sort together and need 8 bytes an entry.
                    entries.append(anchors.key & ~np.uint64(0xFFFF) | rows[anchors.text].astype(np.uint64))
                entries = np.unique(np.concatenate(entries))
                ids, about_parts = part_of.column(0).to_numpy(), []
                for p, r in _by_part(((entries >> np.uint64(16)) % parts).astype(np.int64)):
                    # A part gets the ids of its own entries only, so that what is sent does not grow with the parts.
                    used, row = np.unique(entries[r] & np.uint64(0xFFFF), return_inverse=True)
                    own = entries[r] & ~np.uint64(0xFFFF) | row.astype(np.uint64)
                    about_parts.append({"part": p, "entries": own.tobytes(), "ids": ids[used.astype(int)].tobytes()})
                yield pa.RecordBatch.from_pylist(about_parts, pa.schema(
                    {"part": pa.int64(), "entries": pa.binary(), "ids": pa.binary()}))

    def shared(table: pa.Table) -> pa.Table:
        def sampled() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for entries, ids in zip(table["entries"], table["ids"], strict=True):
                entries = np.frombuffer(entries.as_buffer(), np.uint64)
                rows = (entries & np.uint64(0xFFFF)).astype(int)
                yield entries >> np.uint64(16), np.frombuffer(ids.as_buffer(), np.int64)[rows]

        levels, found = SuffixLevels(), []
        for keys, documents in sampled():
            levels.add(keys, documents)
        for keys, documents in sampled():
            low, high = levels.bounds(keys)
            found.append((documents[low < high], keys[low < high].astype(np.uint32)))
        return _to_buckets(*(np.concatenate(x) for x in zip(*found, strict=True)), parts)

    anchors = known.mapInArrow(sample, "part long, entries binary, ids binary").groupBy("part").applyInArrow(
        shared, PACKED)
    wanted = _from_buckets(anchors, np.dtype(np.uint32))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found, pack = batch.column(0).to_numpy(), batch.column(2), zstandard.ZstdCompressor(1)
            for rows, places, pieces in _stretches(batch.column(1), least):
                a = Anchors(pieces, least)
                keys = [np.frombuffer(found[int(row)].as_buffer(), np.uint32) for row in rows]
                asked = np.repeat(np.arange(len(pieces), dtype=np.uint64), [len(k) for k in keys]) << np.uint64(32)
                asked |= np.concatenate(keys)
                short = (a.key >> np.uint64(16)).astype(np.uint32)
                hit = np.isin(a.text.astype(np.uint64) << np.uint64(32) | short, asked)
                key, text, first = a.key[hit] >> np.uint64(16), a.text[hit], a.first[hit]
                lengths, documents = a.last[hit] - first + least, ids[rows[text]]
                starts = first - a.begins[text] + places[text]
                # Of a common passage, only the first copy of each stretch of texts travels on.
                done = settled_here(a.data, documents, key, first, lengths)
                spans = np.rec.fromarrays([starts[done], (starts + lengths)[done]], dtype=SPAN)
                about_parts = [{"part": ~row["bucket"], "about": row["ids"], "bytes": row["values"]}
                               for row in _to_buckets(documents[done], spans, parts).to_pylist()]
                left = np.flatnonzero(~done)
                for p, r in _by_part((key[left] % parts).astype(np.int64)):
                    r = left[r]
                    length, at = lengths[r], _positions(first[r], lengths[r])
                    about = (documents[r], starts[r], length)
                    about_parts.append({"part": p, "bytes": pack.compress(a.data[at]), "about": pack.compress(
                        b"".join(x.astype(kind).tobytes() for x, kind in zip(about, _ABOUT, strict=True)))})
                yield pa.RecordBatch.from_pylist(about_parts, pa.schema(
                    {"part": pa.int64(), "about": pa.binary(), "bytes": pa.binary()}))

    def repeats(table: pa.Table) -> pa.Table:
        if table["part"][0].as_py() < 0:  # spans that are known already
            return pa.table({"bucket": pc.bit_wise_not(table["part"]), "ids": table["about"], "values": table["bytes"]})
        return _to_buckets(*repeated_runs(table, least), parts)

    near = (texts.join(wanted, "doc_id").select("doc_id", "text", "found")
            .mapInArrow(surroundings, "part long, about binary, bytes binary"))
    return _from_buckets(near.groupBy("part").applyInArrow(repeats, PACKED), SPAN)


def cut_out(data: bytes, found: bytes | None) -> tuple[bytes, int, int]:
    """The bytes outside all spans, the number of bytes removed and of unbroken stretches they formed."""
    spans = np.frombuffer(found or b"", SPAN)
    spans = spans[np.argsort(spans["start"], kind="stable")]
    if not len(spans):
        return data, 0, 0
    reach = np.maximum.accumulate(spans["end"].astype(np.int64))
    start = spans["start"].astype(np.int64)
    head = np.flatnonzero(np.concatenate([[True], start[1:] > reach[:-1]]))
    begin, end = start[head], reach[np.append(head[1:], len(spans)) - 1]
    kept = b"".join(data[a:b] for a, b in zip([0, *end.tolist()], [*begin.tolist(), len(data)], strict=True))
    return kept, len(data) - len(kept), len(head)


def ids_tell_rows_apart(docs: DataFrame) -> bool:
    """Whether every row has a ``doc_id`` of its own."""
    return docs.groupBy("doc_id").count().where(F.col("doc_id").isNull() | (F.col("count") > 1)).isEmpty()


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``: another number for each row, in order of ``doc_id``, and rows without an id last.

    Rows that share an id are ordered by a hash of their text.
    """
    rows = materialized(docs.withColumn("_row", F.monotonically_increasing_id()))
    ids = rows.select(F.col("doc_id").cast("long").alias("_id"), "_row", F.xxhash64("text").alias("_h1"),
                      F.hash("text").alias("_h2"))
    known = number_rows(ids.where(F.col("_id").isNotNull()), "_id", "_key").select("_row", "_key")
    others = ids.where(F.col("_id").isNull()).select("_row", (F.col("_row") + F.lit(1 << 62)).alias("_key"))
    return rows.join(materialized(known.unionByName(others)), "_row").drop("_row")


def without_repeats(docs: DataFrame, least: int = 50) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; all rows and columns stay.

    A cut inside a character drops the rest of it.  Null texts stay null.  Ids may be missing or repeated.
    """
    @F.udf("string", useArrow=True)
    def rest(text: str | None, found: bytes | None) -> str | None:
        return None if text is None else cut_out(text.encode(), found)[0].decode("utf-8", "ignore")

    rows = docs.withColumn("_key", F.col("doc_id").cast("long")) if ids_tell_rows_apart(docs) else numbered(docs)
    spans = repeated_spans(rows.select(F.col("_key").alias("doc_id"), "text"), least).select(
        F.col("doc_id").alias("_key"), F.col("found").alias("_found"))
    joined = rows.join(spans, "_key", "left")
    return joined.select(*(rest(c, "_found").alias(c) if c == "text" else c for c in docs.columns))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 bytes or more that an earlier one holds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    if ids_tell_rows_apart(docs):
        return _digests(docs)
    rows = numbered(docs)
    done = _digests(rows.select(F.col("_key").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_key")
    return rows.select("_key", F.col("doc_id").cast("long")).join(done, "_key").drop("_key")


def _digests(docs: DataFrame) -> DataFrame:
    docs = keyed_texts(docs)
    columns = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(),
               "kept_sha256": pa.string()}

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, found in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                data = (text or "").encode("utf-8", "replace")
                kept, removed, spans = cut_out(data, found)
                rows.append((doc_id, len(data), removed, spans, hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_pylist([dict(zip(columns, r, strict=True)) for r in rows], pa.schema(columns))

    return (docs.join(repeated_spans(docs), "doc_id", "left").select("doc_id", "text", "found")
            .mapInArrow(digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))
