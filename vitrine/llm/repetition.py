"""Repetition inside texts, from suffix arrays over words.

Many texts are laid end to end and their suffixes sorted together by doubling: after step k they are ordered by their
first 2 ** k words, and only those that still tie go on.  Neighbours in the final order have the longest common
prefixes; where one is long enough, its passage is a repeat, and the union of all such passages is what the text
repeats.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import read_table

SPACE, SYMBOLS = b" \t\n\r\x0b\f", b"#*$%&|<>"
#: Texts are sorted together until they hold this many words; a longer text is sorted alone.
WORDS_AT_ONCE = 300_000
COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat"]


@dataclass(frozen=True)
class RepeatLimits:
    """What a text may have: the share of its words in repeats, and the words in its longest repeat."""

    share: float = 0.3
    longest: int = 100


def shared_words(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, sure: int) -> np.ndarray:
    """How many words agree from each ``a`` and ``b`` on, at least ``sure`` and at most ``most``.

    ``a`` comes right before ``b`` in the order of suffixes, and ``b`` rises.  One word further on, at most one word fewer
    agrees, so each comparison goes on where the last one ended and all of them together read the text about once.
    """
    common, word = np.empty(len(a), np.int64), memoryview(words)
    length, last = 0, -2
    for k, (i, j, limit) in enumerate(zip(memoryview(a), memoryview(b), memoryview(most), strict=True)):
        length = max(length - 1, sure) if j == last + 1 else sure
        while length < limit and word[i + length] == word[j + length]:
            length += 1
        common[k], last = length, j
    return common


def longest_repeats(words: np.ndarray, text: np.ndarray, least: int) -> np.ndarray:
    """For each position, the words of the longest passage from there that also starts elsewhere in its text.

    Passages under ``least`` words count as 0.  ``words`` and ``text`` hold each position's word and text number;
    a text's positions are contiguous and its number does not fall.
    """
    n = len(words)
    longest = np.zeros(n, np.int64)
    if n == 0:
        return longest
    end = np.searchsorted(text, text, side="right")
    index = np.arange(n)
    key = text * (int(words.max()) + 1) + words
    order = np.argsort(key, kind="stable")
    new = np.concatenate([[True], np.diff(key[order]) != 0])
    # A rank is the place of a group's first member in the order, so that a group can be refined on its own.
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, index, 0))
    group = np.cumsum(new) - 1
    tied, span = order[np.bincount(group)[group] > 1], 1
    # Equal ranks here mean that the next `sure` words agree: as many as doubling can reach without passing `least`.
    known, sure = rank, 1
    while len(tied):
        nxt = tied + span
        after = np.where(nxt < end[tied], rank[np.minimum(nxt, n - 1)] + 1, 0)
        by = np.argsort(rank[tied] * (n + 1) + after, kind="stable")
        tied, after = tied[by], after[by]
        old, place = rank[tied], index[: len(tied)]
        other = np.concatenate([[True], np.diff(old) != 0])
        new = other | np.concatenate([[True], np.diff(after) != 0])
        heads = np.maximum.accumulate(np.where(new, place, 0)) - np.maximum.accumulate(np.where(other, place, 0))
        rank = rank.copy()
        rank[tied] = old + heads
        group = np.cumsum(new) - 1
        tied, span = tied[np.bincount(group)[group] > 1], span * 2
        if span <= least:
            known, sure = rank, span
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = index
    a, b = suffixes[:-1], suffixes[1:]
    pairs = known[a] == known[b]
    a, b = a[pairs], b[pairs]
    by = np.argsort(b)
    a, b = a[by], b[by]
    common = shared_words(words, a, b, np.minimum(end[a] - a, end[b] - b), sure)
    common[common < least] = 0
    longest[b] = common
    longest[a] = np.maximum(longest[a], common)
    return longest


def _duplicate_lines(text: str) -> int:
    lines = [x for x in text.split("\n") if x.encode("utf-8", "replace").translate(None, SPACE)]
    return len(lines) - len(set(lines))


def measure(texts: Iterable[str | None], window: int = 8) -> pd.DataFrame:
    """The columns ``COLUMNS`` for each text.  Null texts count as empty, and these have 0 everywhere."""
    numbers: dict[bytes, int] = {}
    rows, waiting, size = [], [], 0

    def settle() -> None:
        text = np.repeat(np.arange(len(waiting)), [len(w) for w in waiting])
        flat = np.fromiter((i for w in waiting for i in w), np.int64, len(text))
        longest = longest_repeats(flat, text, window)
        edge = np.bincount(np.arange(len(flat)), longest > 0, len(flat) + 1)
        ends = np.flatnonzero(longest)
        edge -= np.bincount(ends + longest[ends], minlength=len(flat) + 1)
        covered = np.cumsum(edge)[:-1] > 0
        repeated = np.bincount(text, covered, len(waiting)).astype(int)
        most = np.zeros(len(waiting), np.int64)
        np.maximum.at(most, text[ends], longest[ends])
        for i in range(len(waiting)):
            rows[len(rows) - len(waiting) + i] += [int(repeated[i]), int(most[i])]

    for value in texts:
        data = (value or "").encode("utf-8", "replace")
        words = data.split()
        blank = len(data) - len(data.translate(None, SPACE))
        rows.append([len(words), len(value or "") - blank, len(data) - len(data.translate(None, SYMBOLS)),
                     _duplicate_lines(value or "")])
        waiting.append([numbers.setdefault(w, len(numbers)) for w in words])
        size += len(words)
        if size >= WORDS_AT_ONCE:
            settle()
            numbers, waiting, size = {}, [], 0
    settle()
    return pd.DataFrame(rows, columns=COLUMNS, dtype="int64")


def repetition(text: Column, window: int = 8) -> Column:
    """A struct of ``COLUMNS`` for a text column; ``window`` is the shortest repeat that counts, in words."""
    @F.pandas_udf(", ".join(f"{c} long" for c in COLUMNS))
    def of(texts: pd.Series) -> pd.DataFrame:
        return measure(texts, window)

    return of(text)


def within_limits(limits: RepeatLimits) -> Column:
    """Whether a text's repeats stay within the limits; a text without words does."""
    return ((F.col("n_repeat_words") <= limits.share * F.col("n_words"))
            & (F.col("longest_repeat") <= limits.longest))


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and whether it is worth keeping."""
    docs = read_table(spark, data_dir, "documents")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (docs.select("doc_id", repetition(F.col("text")).alias("r")).select("doc_id", "r.*")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & within_limits(RepeatLimits())))
