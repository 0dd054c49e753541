"""Text quality by regularised quadratic discriminant analysis of document statistics."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.shipping import ship_by_value
from shelfwise.llm.tables import labelled_sample

# Shrinkage of a class's covariance towards the pooled one, and of that towards its diagonal's mean.
POOLING = 0.3
ROUNDING = 0.02
# Byte classes whose shares of a text are statistics.
BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r",
    b".,;:'\"",
    b"!?",
    b"*#$%&@^~+=<>|\\_/",
    b"()[]{}",
)
_CLASS_OF = np.full(256, len(BYTE_CLASSES))
for _number, _members in enumerate(BYTE_CLASSES):
    _CLASS_OF[list(_members)] = _number


def document_statistics(text: str | None) -> np.ndarray:
    """Transformed statistics of a whole text: byte classes, length, word shapes and repetition.

    Shares are taken to the log scale, where rare kinds of bytes spread out and
    the classes look more nearly normal.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    shares = np.bincount(_CLASS_OF[np.frombuffer(data, np.uint8)], minlength=len(BYTE_CLASSES) + 1)
    words = data.split()
    lines = [line for line in data.split(b"\n") if line]
    n = max(1, len(words))
    lengths = np.array([len(word) for word in words] or [0])
    most_common = Counter(words).most_common(1)
    ends = sum(word[-1:] in b".,;:!?" for word in words)
    ratios = [
        len(set(words)) / n,
        len(set(lines)) / max(1, len(lines)),
        (most_common[0][1] if most_common else 0) / n,
        ends / n,
    ]
    return np.concatenate(
        [
            np.log(shares / max(1, len(data)) + 1e-3),
            [np.log1p(len(words)), np.log1p(lengths.mean()), np.log1p(lengths.std())],
            np.log(np.array(ratios) + 1e-2),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """Per class (0 and 1): mean, Cholesky factor of the covariance, and log prior less half its log determinant."""

    centre: np.ndarray
    scale: np.ndarray
    means: tuple[np.ndarray, ...]
    factors: tuple[np.ndarray, ...]
    offsets: tuple[float, ...]

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Probability of class 1 from the difference of log densities."""
        if not self.means:
            return np.full(len(statistics), self.offsets[0])
        x = (statistics - self.centre) / self.scale
        logs = [
            offset - 0.5 * (np.linalg.solve(factor, (x - mean).T) ** 2).sum(axis=0)
            for mean, factor, offset in zip(self.means, self.factors, self.offsets)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -30, 30)))


def discriminant(statistics: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> QualityModel:
    """Fit both classes; with only one of them, every text scores as that class.

    ``counts`` says how many documents each row stands for; the priors follow it.
    """
    if len(set(labels)) < 2:
        only = float(labels[0]) if len(labels) else 0.5
        return QualityModel(np.zeros(0), np.zeros(0), (), (), (only,))
    centre, scale = statistics.mean(axis=0), statistics.std(axis=0) + 1e-6
    x = (statistics - centre) / scale
    groups = [x[labels == label] for label in (0, 1)]
    spreads = [(g - g.mean(axis=0)).T @ (g - g.mean(axis=0)) for g in groups]
    shares = [counts[labels == label].sum() / counts.sum() for label in (0, 1)]
    pooled = sum(spreads) / len(x)
    factors, offsets = [], []
    for group, spread, share in zip(groups, spreads, shares):
        covariance = (1 - POOLING) * spread / len(group) + POOLING * pooled
        level = np.trace(covariance) / len(covariance) + 1e-6
        covariance = (1 - ROUNDING) * covariance + ROUNDING * level * np.eye(len(covariance))
        factor = np.linalg.cholesky(covariance)
        factors.append(factor)
        offsets.append(float(np.log(share) - np.log(np.diag(factor)).sum()))
    means = tuple(group.mean(axis=0) for group in groups)
    return QualityModel(centre, scale, means, tuple(factors), tuple(offsets))


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 6000) -> QualityModel:
    """Learn from documents labelled in ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``per_class`` labelled documents of each class are read, chosen by
    hash, and the priors are the class shares of all labelled ones; only the
    sample's statistics reach the driver.
    """
    ship_by_value(__name__)
    chosen = labelled_sample(labels, "quality", per_class)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["label", "weight"]].assign(x=[document_statistics(t) for t in batch["text"]])

    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("text", "label", "weight")
        .mapInPandas(measure, "label int, weight double, x array<double>")
        .toPandas()
    )
    statistics = np.stack(sample["x"]) if len(sample) else np.zeros((0, 1))
    return discriminant(statistics, sample["label"].to_numpy(), sample["weight"].to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality`` added (0 to 1, higher is better), from whole texts.

    All rows and columns stay; a column named ``quality`` is replaced. Null
    texts score like empty ones.
    """
    ship_by_value(__name__)

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series([], dtype="float64")
        return pd.Series(model.scores(np.stack([document_statistics(text) for text in texts])))

    return docs.withColumn("quality", quality("text"))
