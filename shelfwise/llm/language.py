"""Language identification by sparse logistic regression on character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.shipping import ship_by_value

UNDETERMINED = "und"
# Hash buckets of the 1- to 3-grams.
BUCKETS = 1 << 14
# Follow-the-regularised-leader: learning rate, its smoothing, and the two penalties.
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.01
EPOCHS = 4
# Characters hashed at once.
_CHUNK = 1 << 20
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def ngram_counts(text: str) -> np.ndarray:
    """How often each bucket's character 1-, 2- and 3-grams occur in the lower-cased text."""
    codes = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(codes), _CHUNK):
        part = codes[at : at + _CHUNK + 2]
        for n in (1, 2, 3):
            here = max(0, min(_CHUNK, len(codes) - at - n + 1))
            hashed = np.full(here, n, np.uint32)
            for i in range(n):
                hashed = (hashed ^ part[i : i + here]) * _FACTORS[i]
                hashed ^= hashed >> np.uint32(15)
            counts += np.bincount(hashed & np.uint32(BUCKETS - 1), minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Inverse document frequencies, a weight per bucket and language, and the calibrated temperature."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        x = ngram_counts(text) * self.idf
        shares = softmax(x @ self.weights / np.sqrt(x @ x) / self.temperature)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int) -> np.ndarray:
    """Multinomial weights by FTRL-proximal steps over sparse rows; the L1 penalty keeps weak ones at zero."""
    z = np.zeros((BUCKETS, classes))
    n = np.zeros((BUCKETS, classes))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    order = np.random.default_rng(5)
    for _ in range(EPOCHS):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            w = weights(at)
            error = softmax(x @ w)
            error[labels[i]] -= 1
            gradient = x[:, None] * error
            step = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / ALPHA
            z[at] += gradient - step * w
            n[at] += gradient**2
    return weights(slice(None))


def fit_language(docs: DataFrame, per_language: int = 400) -> LanguageModel:
    """Learn the values of ``lang`` from ``text``.

    Up to ``per_language`` documents of each language are read, chosen by hash;
    their n-gram counts reach the driver, not their texts. Four fifths of them
    train the weights, the rest calibrates the temperature.
    """
    ship_by_value(__name__)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        docs.where("lang is not null and doc_id is not null")
        .select("doc_id", "lang")
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= per_language)
        .select("doc_id", "lang")
        .distinct()
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                counts = ngram_counts(text)
                at = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": [lang], "buckets": [at.astype("i4")], "counts": [counts[at].astype("i4")]})

    sample = (
        docs.select("doc_id", "lang", "text")
        .where("text is not null")
        .join(F.broadcast(chosen), ["doc_id", "lang"])
        .select("lang", "text")
        .mapInPandas(count, "lang string, buckets array<int>, counts array<int>")
        .orderBy("lang", F.xxhash64("buckets", "counts"))
        .toPandas()
    )
    if sample.empty:
        return LanguageModel((), np.zeros(BUCKETS), np.zeros((BUCKETS, 0)), 1.0)
    languages = tuple(sorted(set(sample["lang"])))
    labels = sample["lang"].map(languages.index).to_numpy()
    seen = np.bincount(np.concatenate(sample["buckets"]), minlength=BUCKETS)
    idf = np.log((1 + len(sample)) / (1 + seen)) + 1
    rows = []
    for at, counts in zip(sample["buckets"], sample["counts"]):
        x = counts * idf[at]
        rows.append((at, x / np.sqrt(x @ x)))
    held = np.arange(len(rows)) % 5 == 4
    weights = follow_the_leader([r for r, h in zip(rows, held) if not h], labels[~held], len(languages))
    temperature = 1.0
    if held.any():
        z = np.array([x @ weights[at] for (at, x), h in zip(rows, held) if h])
        right = labels[held]
        grid = np.geomspace(0.02, 5, 60)
        losses = [-np.log(softmax(z / t)[np.arange(len(z)), right] + 1e-12).mean() for t in grid]
        temperature = float(grid[int(np.argmin(losses))])
    return LanguageModel(languages, idf, weights, temperature)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with a struct ``language`` added: ``code`` and ``score`` (its probability), from whole texts.

    All rows and columns stay; a column named ``language`` is replaced. Null
    texts and texts without a letter get ``und`` and score 0.
    """
    ship_by_value(__name__)

    @F.pandas_udf("code string, score double")
    def language(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(text) for text in texts], columns=["code", "score"])

    return docs.withColumn("language", language("text"))
