"""Packing tokenised documents into sequences of fixed length by the sum-of-squares rule.

Each piece goes where the squared counts of open sequences per free length become smallest, which keeps many
different free lengths on offer.  Pieces are dealt into groups of bounded size that are packed side by side; a group
leaves a handful of sequences unfilled, whatever the corpus's size.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, models, pre_tokenizers

from vitrine.llm.common import materialized, read_table

#: How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"
#: tiktoken fails on about a million white-space characters in a row; texts with more than this many go to tokenizers.
LONGEST_BLANK = 100_000
PIECES_PER_GROUP = 40_000
PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"


@lru_cache(maxsize=1)
def load_tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """The byte-pair encoding of a rank file's content: base64 token and rank on each line."""
    merges = _tokens(ranks)
    return tiktoken.Encoding("packing", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


def _tokens(ranks: bytes) -> dict[bytes, int]:
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}


@lru_cache(maxsize=1)
def load_patient_tokenizer(ranks: bytes) -> Tokenizer:
    """The same encoding in tokenizers, which is slower but takes white space of any length."""
    tokens = _tokens(ranks)
    # Byte-level vocabularies spell printable bytes as themselves and the others by letters from U+0100 on.
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    letters = [chr(b if b in shown else next(others)) for b in range(256)]
    spell = lambda token: "".join(letters[b] for b in token)

    def halves(token: bytes) -> tuple[str, str]:
        """The two tokens whose merge gives ``token``."""
        parts = [token[i: i + 1] for i in range(len(token))]
        while len(parts) > 2:
            i = min(range(len(parts) - 1), key=lambda i: tokens.get(parts[i] + parts[i + 1], len(tokens)))
            parts[i: i + 2] = [parts[i] + parts[i + 1]]
        return spell(parts[0]), spell(parts[1])

    merges = [halves(t) for t in sorted(tokens, key=tokens.get) if len(t) > 1]
    tokenizer = Tokenizer(models.BPE({spell(t): rank for t, rank in tokens.items()} | {END_OF_TEXT: len(tokens)}, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.add_special_tokens([AddedToken(END_OF_TEXT, normalized=False, special=True)])
    return tokenizer


def encode(tokenizer: tiktoken.Encoding, ranks: bytes, text: str) -> np.ndarray:
    """Token ids; the end-of-text marker inside a text is its own id, as the vocabulary's tokenizer reads it."""
    text = text.encode("utf-8", "replace").decode()
    if len(text) > LONGEST_BLANK and any(m.end() - m.start() > LONGEST_BLANK for m in re.finditer(r"\s+", text)):
        return np.array(load_patient_tokenizer(ranks).encode(text, add_special_tokens=False).ids, "<u4")
    ids = tokenizer.encode(text, allowed_special="all") if END_OF_TEXT in text else tokenizer.encode_ordinary(text)
    return np.array(ids, "<u4")


def pieces(docs: DataFrame, ranks: bytes, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Every document's pieces: ``doc_id, piece, start, length, ids_crc32``.

    A document is its token ids and then ``end_id``; a null text has the latter alone.  Documents of up to
    ``capacity`` ids are one piece.  Longer ones are cut so that all pieces but the first are full.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(ranks)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.append(encode(tokenizer, ranks, text or ""), np.uint32(end_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                for piece, end in enumerate(range(first, len(ids) + 1, capacity)):
                    start = max(end - capacity, 0) if piece else 0
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), *[pa.int64()] * 3), strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_COLUMNS)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest pieces first.

    Moving a sequence from free length g to g - s changes the sum of squares by 2 * (count[g - s] - count[g]) + 2, or
    by 1 - 2 * count[g] if that fills it; a new sequence adds 2 * count[capacity - s] + 1.  The first of the best
    choices has the least free length.
    """
    count = np.zeros(capacity + 1, np.int64)
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    n = 0
    for i in np.argsort(-lengths, kind="stable"):
        s = int(lengths[i])
        change = 2 * (count[: capacity - s] - count[s:capacity]) + 2
        if s < capacity:
            change[0] -= 1
            change[count[s:capacity] == 0] = np.iinfo(np.int64).max
            best = int(change.argmin())
        if s < capacity and change[best] <= 2 * count[capacity - s] + 1:
            free = best + s
            number = open_at[free].pop()
            count[free] -= 1
        else:
            free, number, n = capacity, n, n + 1
        sequence[i], offset[i] = number, capacity - free
        if free > s:
            open_at[free - s].append(number)
            count[free - s] += 1
    return sequence, offset


def pack(cut: DataFrame, capacity: int = 2048) -> DataFrame:
    """``cut`` with ``sequence_id`` and ``offset``: where each piece lies, without gaps, in as few sequences as it can.

    Needs ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``; no rows give no sequences.
    """
    cut = materialized(cut)
    groups = max(1, -(-cut.count() // PIECES_PER_GROUP))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        # Rows may arrive in any order; placing them in a fixed one gives the same result again.
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], ignore_index=True)
        sequence, offset = sum_of_squares(rows["length"].to_numpy(), capacity)
        return rows.assign(sequence_id=(rows["dealt"].to_numpy() << 32) + sequence, offset=offset).drop(columns="dealt")

    dealt = cut.withColumn("dealt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("dealt").applyInPandas(place, f"{PIECE_COLUMNS}, sequence_id long, offset long")


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """A tokenizer's rank file, from the driver's disk or any store that Spark reads."""
    if re.match(r"[a-z0-9]+://", path):
        return bytes(spark.read.format("binaryFile").load(path).first()["content"])
    with open(path, "rb") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; the vocabulary's folder defaults to TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(pieces(read_table(spark, data_dir, "documents"), read_ranks(spark, f"{folder}/byte_bpe_50k.tiktoken")))
