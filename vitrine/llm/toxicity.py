"""Toxicity of texts: a bidirectional gated recurrent network with attention over windows of words.

A word enters as its own embedding, if it is in the vocabulary, beside the mean embedding of its hashed character
trigrams.  Every text is read in overlapping windows and scores as its worst window, so one insult in a long text
counts.  The network is trained in numpy; its squashing function is x / (1 + |x|), which needs no exponentials.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import crc_remainder, labelled_sample, read_table

WINDOW, STEP = 32, 24
WORD_DIMS, CHAR_DIMS, HIDDEN, CHAR_BUCKETS = 6, 4, 8, 4096
#: Texts are scored together until they hold this many words; a longer text is scored in stretches of as many.
WORDS_AT_ONCE = 200_000
_LETTERS = bytes(c | 0x20 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters; nothing for null."""
    return (text or "").encode("utf-8", "replace").translate(_LETTERS).split()


def squash(x: np.ndarray) -> np.ndarray:
    return x / (1 + np.abs(x))


def slope(y: np.ndarray) -> np.ndarray:
    """The derivative of ``squash`` where its value is ``y``."""
    return (1 - np.abs(y)) ** 2


def char_trigrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all words' trigrams, word ends included, and how many each word has."""
    lengths = np.array([len(w) for w in words])
    data = np.frombuffer(b"".join(b" %b " % w for w in words), np.uint8).astype(np.uint32)
    rolled = (data[:-2] * np.uint32(0x01000193) + data[1:-1]) * np.uint32(0x01000193) + data[2:]
    inside = np.ones(len(data), bool)
    ends = np.cumsum(lengths + 2)
    inside[ends - 1] = inside[ends - 2] = False
    return ((rolled * np.uint32(0x9E3779B1)) >> np.uint32(20))[inside[:-2]].astype(np.int64), lengths


def window_starts(n_words: int) -> range:
    """Starts of the overlapping windows that cover a text; a short or empty text has one."""
    return range(0, max(n_words - (WINDOW - STEP), 1), STEP)


class Network:
    """Parameters, scores and gradients."""

    def __init__(self, vocabulary: list[bytes], seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        dims, h = WORD_DIMS + CHAR_DIMS, HIDDEN
        draw = lambda *shape: rng.normal(0, 0.4, shape).astype(np.float32)
        self.vocabulary = {w: i + 1 for i, w in enumerate(vocabulary)}  # 0: any other word
        self.p = {"word": draw(len(vocabulary) + 1, WORD_DIMS) * 0.1, "char": draw(CHAR_BUCKETS, CHAR_DIMS) * 0.1,
                  "attend": draw(2 * h), "out": draw(2 * h), "bias": np.zeros(1, np.float32)}
        for side in "fb":
            self.p |= {f"in_{side}": draw(dims, 3 * h), f"gates_{side}": draw(h, 2 * h), f"state_{side}": draw(h, h),
                       f"bias_{side}": np.zeros(3 * h, np.float32)}
        self.scale, self.shift = 1.0, 0.0

    def features(self, words: list[bytes]) -> tuple[np.ndarray, tuple]:
        """One input row for each distinct word, after a row of zeros for padding."""
        ids = np.array([self.vocabulary.get(w, 0) for w in words], np.int64)
        table = np.zeros((len(words) + 1, WORD_DIMS + CHAR_DIMS), np.float32)
        if not words:
            return table, (ids, ids, ids)
        buckets, counts = char_trigrams(words)
        starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
        table[1:, :WORD_DIMS] = self.p["word"][ids]
        table[1:, WORD_DIMS:] = np.add.reduceat(self.p["char"][buckets], starts) / counts[:, None]
        return table, (ids, buckets, counts)

    def _read(self, table: np.ndarray, windows: np.ndarray, side: str, keep: list | None) -> np.ndarray:
        h = np.zeros((len(windows), HIDDEN), np.float32)
        states = np.empty((windows.shape[1], len(windows), HIDDEN), np.float32)
        inputs = table @ self.p[f"in_{side}"] + self.p[f"bias_{side}"]
        for t in range(windows.shape[1]) if side == "f" else reversed(range(windows.shape[1])):
            x = np.take(inputs, windows[:, t], axis=0)
            s = squash(x[:, : 2 * HIDDEN] + h @ self.p[f"gates_{side}"])
            gates = 0.5 + 0.5 * s
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            c = squash(x[:, 2 * HIDDEN:] + (r * h) @ self.p[f"state_{side}"])
            if keep is not None:
                keep.append((t, h, s, z, r, c))
            h = h + z * (c - h)
            states[t] = h
        return states

    def logits(self, table: np.ndarray, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """One score per window; ``windows`` holds rows of ``table``."""
        steps = {side: [] if keep is not None else None for side in "fb"}
        states = np.concatenate([self._read(table, windows, side, steps[side]) for side in "fb"], axis=2)
        e = states @ self.p["attend"]
        a = np.exp(e - e.max(axis=0))
        a /= a.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", a, states)
        if keep is not None:
            keep |= {"steps": steps, "states": states, "a": a, "pooled": pooled}
        return pooled @ self.p["out"] + self.p["bias"][0]

    def gradients(self, words: list[bytes], windows: np.ndarray, labels: np.ndarray,
                  weights: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Weighted log loss of the windows and its gradient by parameter."""
        table, (ids, buckets, counts) = self.features(words)
        kept: dict = {}
        z = self.logits(table, windows, kept)
        p, states, a = 1 / (1 + np.exp(-z)), kept["states"], kept["a"]
        loss = float((weights * np.logaddexp(0, np.where(labels == 1, -z, z))).sum())
        dz = (weights * (p - labels)).astype(np.float32)
        g = {"out": kept["pooled"].T @ dz, "bias": np.array([dz.sum()], np.float32)}
        d_pooled = dz[:, None] * self.p["out"]
        da = np.einsum("bh,tbh->tb", d_pooled, states)
        de = a * (da - (a * da).sum(axis=0))
        g["attend"] = np.einsum("tb,tbh->h", de, states)
        d_states = a[:, :, None] * d_pooled + de[:, :, None] * self.p["attend"]
        d_table = np.zeros_like(table)
        for k, side in enumerate("fb"):
            w_in, w_gates, w_state = (self.p[f"{n}_{side}"] for n in ("in", "gates", "state"))
            d_inputs = np.zeros((len(table), 3 * HIDDEN), np.float32)
            g_gates, g_state, dh = np.zeros_like(w_gates), np.zeros_like(w_state), 0
            for t, h, s, zt, r, c in reversed(kept["steps"][side]):
                dh = dh + d_states[t][:, k * HIDDEN: (k + 1) * HIDDEN]
                dc = dh * zt * slope(c)
                d_rh = dc @ w_state.T
                ds = np.concatenate([dh * (c - h), d_rh * h], axis=1) * 0.5 * slope(s)
                g_state += (r * h).T @ dc
                g_gates += h.T @ ds
                np.add.at(d_inputs, windows[:, t], np.concatenate([ds, dc], axis=1))
                dh = dh * (1 - zt) + d_rh * r + ds @ w_gates.T
            g |= {f"in_{side}": table.T @ d_inputs, f"gates_{side}": g_gates, f"state_{side}": g_state,
                  f"bias_{side}": d_inputs.sum(axis=0)}
            d_table += d_inputs @ w_in.T
        g["word"], g["char"] = np.zeros_like(self.p["word"]), np.zeros_like(self.p["char"])
        if words:
            np.add.at(g["word"], ids, d_table[1:, :WORD_DIMS])
            np.add.at(g["char"], buckets, np.repeat(d_table[1:, WORD_DIMS:] / counts[:, None], counts, axis=0))
        return loss, g

    def worst_windows(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """Highest window score of each text, its window, and the distinct words that the windows point to."""
        numbers: dict[bytes, int] = {}
        flat = np.fromiter((numbers.setdefault(w, len(numbers) + 1) for t in texts for w in t), np.int64)
        ends = np.cumsum([len(t) for t in texts])
        begins = ends - [len(t) for t in texts]
        starts = [window_starts(len(t)) for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(s) for s in starts])
        at = (np.fromiter((x for s in starts for x in s), np.int64, len(owner)) + begins[owner])[:, None] + np.arange(WINDOW)
        windows = np.where(at < ends[owner][:, None], np.append(flat, 0)[np.minimum(at, len(flat))], 0)
        table, _ = self.features(list(numbers))
        scores = np.concatenate([self.logits(table, windows[i: i + 4096]) for i in range(0, len(windows), 4096)])
        order = np.lexsort((-scores, owner))
        first = order[np.concatenate([[True], np.diff(owner[order]) > 0])]
        return scores[first], windows[first], owner[first], list(numbers)

    def score(self, texts: Iterable[str | None]) -> np.ndarray:
        """Probability of the label for each text; null and empty texts are scored as one empty window."""
        found, batch, owners, size = [], [], [], 0

        def settle() -> None:
            if batch:
                found.append((np.array(owners), self.worst_windows(batch)[0]))

        n = 0
        for n, text in enumerate(texts, 1):
            words = split_words(text)
            # A very long text goes on in stretches that overlap as its windows do.
            for start in range(0, max(len(words) - (WINDOW - STEP), 1), WORDS_AT_ONCE // STEP * STEP):
                batch.append(words[start: start + WORDS_AT_ONCE // STEP * STEP + WINDOW - STEP])
                owners.append(n - 1)
                size += len(batch[-1])
                if size >= WORDS_AT_ONCE:
                    settle()
                    batch, owners, size = [], [], 0
        settle()
        worst = np.full(n, -np.inf)
        for own, scores in found:
            np.maximum.at(worst, own, scores)
        return 1 / (1 + np.exp(-(self.scale * worst + self.shift)))


def _telling_words(texts: list[list[bytes]], labels: np.ndarray, most: int) -> tuple[list[bytes], np.ndarray]:
    """The ``most`` words whose presence says most about the label, and their log odds."""
    seen = [Counter(w for t, y in zip(texts, labels, strict=True) if y == v for w in set(t)) for v in (0, 1)]
    n = [max(int((labels == v).sum()), 1) for v in (0, 1)]
    odds = {w: np.log((seen[1][w] + 0.5) / (n[1] + 1)) - np.log((seen[0][w] + 0.5) / (n[0] + 1))
            for w in seen[0].keys() | seen[1].keys() if seen[0][w] + seen[1][w] >= 3}
    weight = {w: abs(v) * (seen[0][w] / n[0] + seen[1][w] / n[1]) for w, v in odds.items()}
    words = sorted(odds, key=lambda w: (-weight[w], w))[:most]
    return words, np.array([odds[w] for w in words], np.float32)


def train(rows: list[tuple[str, int]], epochs: int = 12, rate: float = 0.01, most_words: int = 4000,
          seed: int = 3) -> Network:
    """Fit on (text, 0 or 1) rows, copies counted once.

    Only the text has a label, not its windows: every epoch learns from the window of each text that scores highest
    so far.  Word embeddings start from how much a word's presence tells.  Both labels weigh the same while learning;
    a last logistic fit of text scores restores the share of label 1 in the rows.
    """
    rows = sorted(set(rows))
    texts, labels = [split_words(t) for t, _ in rows], np.array([y for _, y in rows], np.int64)
    words, odds = _telling_words(texts, labels, most_words)
    model = Network(words, seed)
    if len(set(labels)) < 2:
        model.p["out"][:] = 0
        model.shift = 5.0 if labels.any() else -5.0
        return model
    model.p["word"][1:, 0] = np.clip(odds, -3, 3) / 2
    rng = np.random.default_rng(seed)
    balance = np.where(labels == 1, 0.5 / (labels == 1).sum(), 0.5 / (labels == 0).sum()) * len(labels)
    first, second = ({k: np.zeros_like(v) for k, v in model.p.items()} for _ in range(2))
    turn, batch = 0, min(max(len(texts) // 40, 8), 64)
    strong = {w for w, v in zip(words, odds, strict=True) if v > 1}
    for epoch in range(epochs):
        if epoch == 0:  # before anything is learned: the window with most telling words
            chosen = []
            for t in texts:
                starts = window_starts(len(t))
                best = max(starts, key=lambda s: sum(w in strong for w in t[s: s + WINDOW]))
                chosen.append(t[best: best + WINDOW])
            _, windows, _, vocabulary = model.worst_windows(chosen)
        else:
            _, windows, _, vocabulary = model.worst_windows(texts)
        for part in np.array_split(rng.permutation(len(texts)), -(-len(texts) // batch)):
            used, local = np.unique(windows[part], return_inverse=True)
            local = local.reshape(windows[part].shape) + (0 if used[0] == 0 else 1)
            _, grads = model.gradients([vocabulary[i - 1] for i in used if i], local, labels[part],
                                       balance[part] / len(part))
            turn += 1
            for k, g in grads.items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.001 * (g * g - second[k])
                model.p[k] -= rate * (1 - epoch / epochs) * (first[k] / (1 - 0.9 ** turn)) / (
                    np.sqrt(second[k] / (1 - 0.999 ** turn)) + 1e-8)
    worst = model.worst_windows(texts)[0].astype(np.float64)
    model.scale, model.shift = _logistic_fit(worst, labels)
    return model


def _logistic_fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Scale and shift of a one-dimensional logistic regression, lightly drawn towards scale 1."""
    a, b = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        w = p * (1 - p) + 1e-6
        gradient = np.array([((p - y) * x).sum() + (a - 1), (p - y).sum()])
        curve = np.array([[(w * x * x).sum() + 1, (w * x).sum()], [(w * x).sum(), w.sum()]])
        step = np.linalg.solve(curve, gradient)
        a, b = a - np.clip(step[0], -1, 1), b - np.clip(step[1], -1, 1)
    return float(max(a, 0.05)), float(b)


def toxicity(text: Column, model: Network) -> Column:
    """The model's score of a text column, 0 to 1."""
    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts), dtype="float64")

    return of(text)


def fit_documents(docs: DataFrame, labels: DataFrame, per_label: int = 1500, max_chars: int = 8000) -> Network:
    """Train on documents with a ``toxic`` label, leaving out ids whose crc32 leaves remainder 2 by 4.

    The sample has at most ``per_label`` documents of each label, of at most ``max_chars`` characters.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & (crc_remainder("doc_id", 4) != 2)).select("doc_id", "toxic").distinct()
    rows = labelled_sample(docs.select("doc_id", "text").join(known, "doc_id"), "doc_id", "text", "toxic", per_label, max_chars)
    return train(rows)


def clean_documents(docs: DataFrame, model: Network, limit: float = 0.3) -> DataFrame:
    """``docs`` without the rows that score ``limit`` or more."""
    return docs.where(toxicity(F.col("text"), model) < limit)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_documents(docs, read_table(spark, data_dir, "labels"))
    return (docs.select("doc_id", (crc_remainder("doc_id", 4) == 2).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))
