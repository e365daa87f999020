"""Byte-pair encoding that reuses the token ids of text chunks which documents share, and decoding.

A rolling hash over the last 32 bytes decides where a text is cut, so a passage is cut alike wherever it stands.  The
ids of a chunk are found once and then reused.  A cut may fall inside a word, so the ids around each join are repaired:
the text from the last word start before it to the first one after it is encoded again, and if a chunk has no word
start, the next one is taken in as well.  From a word start on, a byte-level tokenizer gives the same ids whatever stands
before, so there the repaired ids agree exactly with those of the whole text.

Documents go to tasks by their smallest chunk hash.  The more chunks two documents share, the likelier they meet, and
copies always do, unless they are so many that Spark splits them among several tasks.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import packing
from vitrine.llm.common import read_table

#: Random factors of the rolling hash, one for each byte value.
FACTORS = np.random.default_rng(11).integers(0, 2 ** 32, 256, np.uint32)
WINDOW = 32
#: A chunk has at least LEAST bytes, and about 2 ** CUT_BITS more.
LEAST, CUT_BITS = 256, 10
#: Long texts are hashed in stretches of this many bytes.
STRETCH = 1 << 20
#: Between a visible character and a space or line feed, the tokenizer always starts a new word.  Some versions of
#: Unicode count U+180E as white space.
FIRST_WORD_START = re.compile(r"(?s).*?[^\s\u180e](?=[ \n])")
LAST_WORD_START = re.compile(r"(?s).*[^\s\u180e](?=[ \n])")
#: Chunks with this many characters together are remembered; then the memory starts anew.
MEMORY = 6_000_000


def rolling_hashes(data: np.ndarray) -> np.ndarray:
    """For each byte, a hash of it and the 31 before it; the first bytes of a text have shorter windows."""
    h, width = FACTORS[data], 1
    while width < WINDOW:
        h[width:] += h[:-width] << np.uint32(width)
        width *= 2
    return h


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of a UTF-8 text end, never inside a character; the last one ends with the text."""
    values, found = np.frombuffer(data, np.uint8), []
    for start in range(0, len(data), STRETCH):
        before = max(start - WINDOW + 1, 0)
        h = rolling_hashes(values[before: start + STRETCH])[start - before:]
        found.append(np.flatnonzero(h >> np.uint32(32 - CUT_BITS) == 0) + start + 1)
    places = np.concatenate([*found, np.array([], np.int64)])
    places = places[places < len(data)]
    places = places[values[places] & 0xC0 != 0x80]
    ends, last = [], 0
    while (i := np.searchsorted(places, last + LEAST)) < len(places):
        ends.append(last := int(places[i]))
    return [*ends, len(data)] if data else []


def hash_of(chunk: bytes) -> int:
    """A signed 64-bit hash."""
    return int.from_bytes(xxhash.xxh3_64_digest(chunk), "little", signed=True)


class Encoder:
    """Token ids of whole texts, built from those of their chunks; ``tokenize`` gives the ids of any text."""

    def __init__(self, tokenize: Callable[[str], np.ndarray], memory: int = MEMORY):
        self.tokenize, self.memory, self.held = tokenize, memory, 0
        self.known: dict[str, tuple[str, np.ndarray | None, str]] = {}

    def chunk(self, text: str) -> tuple[str, np.ndarray | None, str]:
        """The text before a chunk's first word start, the ids from there to its last one, and the text from there on."""
        if text not in self.known:
            first, last = FIRST_WORD_START.match(text), LAST_WORD_START.match(text)
            self.held += len(text)
            if self.held > self.memory:
                self.known.clear()
                self.held = len(text)
            self.known[text] = (text, None, "") if first is None else (
                first[0], self.tokenize(text[first.end(): last.end()]), text[last.end():])
        return self.known[text]

    def encode(self, data: bytes, ends: Iterable[int]) -> np.ndarray:
        """The ids of the whole UTF-8 text whose chunks end at ``ends``."""
        ids, join, start = [], [], 0
        for end in ends:
            before, inner, after = self.chunk(data[start:end].decode())
            join.append(before)
            if inner is not None:
                ids += [self.tokenize("".join(join)), inner]
                join = [after]
            start = end
        return np.concatenate([*ids, self.tokenize("".join(join))])


@lru_cache(maxsize=1)
def shared_encoder(ranks: bytes) -> Encoder:
    """One encoder for all tasks of a Python worker, so that they share its chunks."""
    return Encoder(partial(packing.encode, packing.load_tokenizer(ranks), ranks))


def texts_of(ids: Iterable[np.ndarray], ranks: bytes) -> pa.Array:
    """What lists of ids stand for, the end-of-text marker included; bytes that are no UTF-8 become U+FFFD."""
    tokenizer = packing.load_tokenizer(ranks)
    return pa.array([tokenizer.decode(i.tolist()) for i in ids], pa.string())


def encode(docs: DataFrame, ranks: bytes, decoded: bool = False) -> DataFrame:
    """``doc_id, ids``: every row's token ids, without special tokens around them; a null or empty text has none.

    ``ranks`` is a rank file's content: base64 token and rank on each line.  The end-of-text marker inside a text gets its
    own id.  Rows may repeat; other columns of ``docs`` are left out.  If ``decoded``, the column ``text`` follows: what the
    ids stand for, found by the same Python worker, which a later ``decode`` would need a second one for.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends, keys = [], []
            for text in batch.column("text"):
                data = text.as_buffer().to_pybytes()
                ends.append(chunk_ends(data))
                starts = [0, *ends[-1]]
                keys.append(min((hash_of(data[a:b]) for a, b in zip(starts, ends[-1])), default=0))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(ends, pa.list_(pa.int32())), pa.array(keys, pa.int64())], ["doc_id", "text", "ends", "key"])

    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(ranks)
        for batch in batches:
            found = [encoder.encode(text.as_buffer().to_pybytes(), ends)
                     for text, ends in zip(batch.column("text"), batch.column("ends").to_pylist(), strict=True)]
            offsets = np.cumsum([0, *map(len, found)])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([[], *found]).astype(np.int32)))
            columns = {"doc_id": batch.column("doc_id"), "ids": lists}
            yield pa.RecordBatch.from_pydict(columns | ({"text": texts_of(found, ranks)} if decoded else {}))

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    chunked = texts.mapInArrow(cut, f"doc_id {kind}, text string, ends array<int>, key long").hint("rebalance", "key")
    return chunked.select("doc_id", "text", "ends").mapInArrow(
        to_ids, f"doc_id {kind}, ids array<int>{', text string' if decoded else ''}")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` (``doc_id, ids``) with the column ``text``: what the ids stand for."""
    def to_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = (i.values.to_numpy() for i in batch.column("ids"))
            yield pa.RecordBatch.from_arrays([*batch.columns, texts_of(ids, ranks)], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(to_text, f"doc_id {kind}, ids array<int>, text string")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's number of tokens, with digests of its ids and of the text decoded from them.

    The vocabulary's folder defaults to TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = packing.read_ranks(spark, f"{folder}/byte_bpe_50k.tiktoken")
    found = encode(read_table(spark, data_dir, "documents"), ranks, decoded=True)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))
