"""Language identification: averaged embeddings of hashed character n-grams under a linear softmax.

The model is trained by stochastic gradient descent on a bounded sample.  Since it is linear after averaging, the
product of embeddings and output weights is one table, and a text's scores are the mean of its n-grams' table rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import crc_remainder, labelled_sample, read_table

BUCKETS = 1 << 16
ORDERS = (1, 2, 3, 4)
#: Texts are hashed in stretches of this many bytes, so that long texts need no more memory than short ones.
STRETCH = 1 << 20
UNKNOWN = "und"

#: ASCII letters in lower case; every other ASCII character separates words.
_LETTERS = bytes(c | 0x20 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of the text's byte n-grams, word ends included, a stretch at a time."""
    data = b" " + b" ".join(text.encode("utf-8", "replace").translate(_LETTERS).split()) + b" "
    for start in range(0, len(data), STRETCH):
        part = np.frombuffer(data, np.uint8, min(len(data) - start, STRETCH + max(ORDERS) - 1), start).astype(np.uint32)
        rolled, found = np.zeros(len(part), np.uint32), []
        for n in range(1, max(ORDERS) + 1):
            if len(part) < n:
                break
            rolled = rolled[: len(part) - n + 1] * np.uint32(0x01000193) + part[n - 1:] + np.uint32(n)
            # Those that start behind the stretch belong to the next one.
            found.append((rolled[:STRETCH] * np.uint32(0x9E3779B1)) >> np.uint32(16))
        yield np.concatenate(found)


@dataclass
class LanguageModel:
    """``table``: scores of each n-gram bucket by label; ``temperature`` and ``least`` calibrate and reject."""

    labels: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        total, n = np.zeros(len(self.labels)), 0
        for buckets in ngram_buckets(text):
            total += np.take(self.table, buckets, axis=0).sum(axis=0, dtype=np.float64)
            n += len(buckets)
        return total / max(n, 1) + self.bias

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Label, calibrated probability, and whether it is high enough to be relied on."""
        if not has_letter(text):
            return UNKNOWN, 0.0, False
        p = softmax(self.logits(text) / self.temperature)
        best = int(p.argmax())
        return self.labels[best], float(p[best]), bool(p[best] >= self.least)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(rows: list[tuple[str, str]], dims: int = 16, epochs: int = 4, rate: float = 0.5, precision: float = 0.99,
          seed: int = 7) -> LanguageModel:
    """Fit on (text, label) rows; every fifth row only calibrates.

    The temperature minimises the log loss of the calibration rows.  Predictions below the lowest confidence from
    which on ``precision`` of those rows are right are marked as not accepted.  Without rows the model has no labels.
    """
    rows = [(t, y) for t, y in rows if has_letter(t)]
    labels = sorted({y for _, y in rows})
    if not rows:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.1, (BUCKETS, dims)).astype(np.float32)
    out, bias = np.zeros((dims, len(labels)), np.float32), np.zeros(len(labels), np.float32)
    features = []
    for text, y in rows:
        ids, n = np.unique(np.concatenate(list(ngram_buckets(text))), return_counts=True)
        features.append((ids, (n / n.sum()).astype(np.float32), labels.index(y)))
    held = features[4::5] if len(features) >= 20 else features
    fitted = [x for i, x in enumerate(features) if i % 5 != 4] if len(features) >= 20 else features
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(fitted)):
            ids, share, y = fitted[i]
            hidden = share @ embed[ids]
            error = softmax(hidden @ out + bias)
            error[y] -= 1
            back = out @ error
            out -= step * np.outer(hidden, error)
            bias -= 0.1 * step * error
            # Shares are tiny; the n-gram step is scaled up so that embeddings move as fast as the weights.
            embed[ids] -= step * np.outer(share / share.max(), back)
    model = LanguageModel(labels, (embed @ out).astype(np.float32), bias.astype(np.float64))
    scores = np.array([share @ model.table[ids] + bias for ids, share, _ in held])
    truth = np.array([y for *_, y in held])
    loss = lambda t: -np.log(softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    model.temperature = float(min(np.geomspace(0.05, 20, 60), key=loss))
    p = softmax(scores / model.temperature)
    order = np.argsort(-p.max(axis=1), kind="stable")
    right = np.cumsum((p.argmax(axis=1) == truth)[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(right >= precision)
    model.least = float(p.max(axis=1)[order][good[-1]]) if len(good) else 1.0
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the struct column ``language``: ``lang_pred, score, accepted``.

    Whole texts are scored.  Null texts and texts without a letter are ``und`` with score 0, as is everything
    under a model without labels.
    """
    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def language(texts: pd.Series) -> pd.DataFrame:
        rows = [model.predict(t) if model.labels else (UNKNOWN, 0.0, False) for t in texts]
        return pd.DataFrame(rows, columns=["lang_pred", "score", "accepted"])

    return docs.withColumn("language", language("text"))


def document_languages(spark: SparkSession, data_dir: str, per_label: int = 700, max_chars: int = 10_000) -> DataFrame:
    """Predicted language of every document.

    The model learns from at most ``per_label`` documents of each language, of at most ``max_chars`` characters,
    and never from those held out: ids whose crc32 is divisible by 5.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = crc_remainder("doc_id", 5) == 0
    model = train(labelled_sample(docs.where(~held_out), "doc_id", "text", "lang", per_label, max_chars))
    scored = identify(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "language.*")
