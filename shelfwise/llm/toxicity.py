"""Toxicity by compression distance: texts that a dictionary of toxic language shortens are toxic."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.shipping import ship_by_value
from shelfwise.llm.tables import labelled_sample, saved

# Windows hold whole words and end with the one that reaches this size.
WINDOW_BYTES = 64
# Word beginnings, in characters with the spaces around, that can enter the toxic dictionary.
SEGMENT_CHARS = range(5, 11)
# A beginning marks toxic language if it is so many times likelier there, in so many documents at least, and by more
# than chance would give the luckiest of all beginnings. How often it occurs doesn't matter, so rare languages count.
# Having it in two words or more is weighed apart: ordinary texts use many a toxic stem once, but seldom again.
LEAST_RATIO = 8.0
LEAST_DOCS = 3
TOXIC_BYTES = 16_384
# Ordinary text that both dictionaries hold is trained on this many stretches, from anywhere in the sampled texts.
ORDINARY_BYTES = 32_768
STRETCHES = 8192
STRETCH_CHARS = 500

# What is measured of a text's windows, as logarithms: how many gain so many bytes at least, the largest gain, and how
# many windows there are.
GAINS = ["gain_1", "gain_2", "gain_3", "largest", "windows"]

_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the calibration from window gains to a probability."""

    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


def word_beginnings(text: str) -> set[tuple[str, int]]:
    """The beginnings of a text's words, each with 1, and with 2 as well if at least two words have it."""
    words = Counter(_WORD.findall(text.lower()))
    found: set[tuple[str, int]] = set()
    for word, times in words.items():
        for n in SEGMENT_CHARS:
            if len(word) < n - 2:
                break
            segment = f" {word} "[:n]
            if times > 1 or (segment, 1) in found:
                found.add((segment, 2))
            found.add((segment, 1))
    return found


def windows(text: str | None) -> Iterator[bytes]:
    """The words of a whole text, lower-cased, in short runs with a space at both ends."""
    data = f" {' '.join(_WORD.findall((text or '').lower()))} ".encode("utf-8", "surrogatepass")
    at, last = 0, len(data) - 1
    while at < last - 1:
        end = data.find(b" ", min(at + WINDOW_BYTES, last))
        yield data[at : end + 1]
        at = end


def compression_gains(model: ToxicityModel, texts: list[str | None]) -> np.ndarray:
    """What ``GAINS`` lists, per text.

    A window's gain is by how much the toxic dictionary compresses it better
    than the ordinary one. The toxic dictionary is the ordinary one with toxic
    segments in front, so text without them compresses alike: only windows with
    a word that starts like a segment are compressed. The search is deep enough
    to reach segments past ordinary words with the same start.
    """
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=17, hash_log=17, search_log=6, min_match=5, target_length=32,
        strategy=zstandard.STRATEGY_LAZY2, write_checksum=False, write_content_size=False, write_dict_id=False,
    )
    compressors = []
    for content in (model.ordinary, model.toxic + model.ordinary):
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings).compress)
    ordinary, toxic = compressors
    starts = sorted({re.escape(start) for start in re.findall(rb" [^ ]{4}| [^ ]+ ", model.toxic)})
    telling = re.compile(b"|".join(starts) or rb"(?!)").search
    gains = np.zeros((len(texts), len(GAINS)))
    for i, text in enumerate(texts):
        found = np.array([len(ordinary(w)) - len(toxic(w)) if telling(w) else 0 for w in windows(text)])
        gains[i] = (found >= 1).sum(), (found >= 2).sum(), (found >= 3).sum(), max(found.max(initial=0), 0), len(found)
    return np.log1p(gains)


def probabilities(weights: tuple[float, ...], gains: np.ndarray) -> np.ndarray:
    z = weights[0] + gains @ np.array(weights[1:])
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def calibrate(gains: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> tuple[float, ...]:
    """Logistic weights whose score 0.5 lies where the expected F0.5 is highest.

    F0.5 counts precision for more than recall: what is found toxic is dropped,
    and most documents are not toxic. It is expected from the fitted
    probabilities, since single rows of a small sample would move the decision.

    ``counts`` says how many documents each row stands for.
    """
    scale = gains.std(axis=0) + 1e-9
    x = np.column_stack([np.ones(len(gains)), gains / scale])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (counts * p * (1 - p))[:, None]).T @ x + np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (counts * (toxic - p)) - w)
    z = x @ w
    order = np.argsort(-z, kind="stable")
    hits = np.cumsum((counts / (1 + np.exp(-np.clip(z, -30, 30))))[order])
    f_half = 1.25 * hits / (np.cumsum(counts[order]) + 0.25 * hits[-1])
    last_of_tie = np.append(np.diff(z[order]) != 0, True)
    best = int(np.argmax(np.where(last_of_tie, f_half, -1)))
    after = z[order[best + 1]] if best + 1 < len(z) else z[order[best]] - 1
    w[0] -= (z[order[best]] + after) / 2
    return float(w[0]), *map(float, w[1:] / scale)


def ordinary_dictionary(texts: list[str], toxic: list[str]) -> bytes:
    """What ordinary texts have most in common, or all of them if they are too few to train on.

    Words that begin like a ``toxic`` segment are left out: ordinary texts use
    some of them too, and the toxic dictionary would gain nothing on them.
    """
    words = [re.escape(segment.rstrip()) + ("(?= )" if segment.endswith(" ") else r"\w*") for segment in toxic]
    telling = re.compile("|".join(words) or r"(?!)")
    stretches = [telling.sub("", f" {' '.join(_WORD.findall(text.lower()))} ").encode() for text in texts]
    try:
        trained = zstandard.train_dictionary(ORDINARY_BYTES, stretches, k=64, d=8).as_bytes()
    except zstandard.ZstdError:
        trained = b"".join(stretches)
    return trained[-ORDINARY_BYTES:]


def telling_segments(counted: DataFrame, toxic: int, ordinary: int) -> list[str]:
    """The word beginnings that mark toxic documents, most telling last; of each family of beginnings the best one.

    ``counted`` has ``segment``, ``times`` and the sampled documents of each
    class that hold it in so many words at least; ``toxic`` and ``ordinary`` are the sizes of the classes. Beginnings
    are ranked by their likelihood ratio against being equally common.
    """

    def likelihood(found: Column, size: Column | int, rate: Column) -> Column:
        missing = F.lit(size) - found
        return F.when(found > 0, found * F.log(rate)).otherwise(0.0) + F.when(missing > 0, missing * F.log(1 - rate)).otherwise(0.0)

    t, o = F.col("toxic_docs"), F.col("ordinary_docs")
    together = (t + o) / (toxic + ordinary)
    ratio = 2 * (
        likelihood(t, toxic, t / toxic) + likelihood(o, ordinary, o / ordinary)
        - likelihood(t, toxic, together) - likelihood(o, ordinary, together)
    )
    chance = 2 * math.log(max(counted.count(), 2))
    rows = (
        counted.where((t >= LEAST_DOCS) & (t / toxic >= LEAST_RATIO * (o + 0.5) / ordinary))
        .withColumn("ratio", ratio).where(F.col("ratio") > chance)
        .groupBy("segment").agg(F.max("ratio").alias("ratio"))
        .orderBy(F.desc("ratio"), F.desc(F.length("segment")), "segment").limit(TOXIC_BYTES).collect()
    )
    chosen: dict[str, None] = {}
    starts: set[str] = set()
    for row in rows:
        own = {row.segment[:n] for n in range(1, len(row.segment) + 1)}
        if row.segment not in starts and own.isdisjoint(chosen):
            chosen[row.segment] = None
            starts |= own
    return list(reversed(chosen))


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 6000) -> ToxicityModel:
    """Learn from documents labelled in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``per_class`` labelled documents of each class are read, chosen by
    hash, and weighted so that the decision fits the share of toxic documents
    among all labelled ones. The toxic dictionary holds word beginnings much likelier in toxic
    documents; they are counted over the sample in its tasks. If a class has no
    document, nothing is toxic.
    """
    ship_by_value(__name__)
    chosen = labelled_sample(labels, "toxic", per_class)
    sample = saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null"))
    sizes = dict(sample.groupBy("label").count().collect())
    if not sizes.get(0) or not sizes.get(1):
        return ToxicityModel(b"", b"", (-30.0, *[0.0] * len(GAINS)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                seen[label].update(word_beginnings(text))
        rows = [(*key, n, seen[0][key]) for key, n in seen[1].items()]
        rows += [(*key, 0, n) for key, n in seen[0].items() if key not in seen[1]]
        yield pd.DataFrame(rows, columns=["segment", "times", "toxic_docs", "ordinary_docs"])

    counted = saved(
        sample.select("text", "label")
        .mapInPandas(count, "segment string, times int, toxic_docs long, ordinary_docs long")
        .groupBy("segment", "times")
        .agg(F.sum("toxic_docs").alias("toxic_docs"), F.sum("ordinary_docs").alias("ordinary_docs"))
    )
    starts = F.sequence(F.lit(1), F.greatest(F.char_length("text"), F.lit(1)), F.lit(STRETCH_CHARS))
    stretches = (
        sample.where("label = 0").select("text", F.explode(starts).alias("start"))
        .select(F.substr("text", "start", F.lit(STRETCH_CHARS)).alias("stretch"))
        .orderBy(F.xxhash64("stretch")).limit(STRETCHES).collect()
    )
    segments = telling_segments(counted, sizes[1], sizes[0])
    ordinary = ordinary_dictionary([row.stretch for row in stretches], segments)
    model = ToxicityModel("".join(segments).encode()[-TOXIC_BYTES:], ordinary, ())

    def gains(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = compression_gains(model, batch["text"].tolist())
            yield pd.concat([batch[["label", "weight"]], pd.DataFrame(found, batch.index, GAINS)], axis=1)

    measured = (
        sample.select("text", "label", "weight")
        .mapInPandas(gains, ", ".join(["label int", "weight double", *(f"{name} double" for name in GAINS)]))
        .toPandas()
    )
    weights = calibrate(
        measured[GAINS].to_numpy(), measured["label"].to_numpy(float), measured["weight"].to_numpy()
    )
    return ToxicityModel(model.toxic, model.ordinary, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` added (0 to 1; 0.5 and more is toxic), from whole texts.

    All rows and columns stay; a column named ``toxicity`` is replaced. Null and
    empty texts score as a text without any toxic segment.
    """
    ship_by_value(__name__)

    @F.pandas_udf("double")
    def toxicity(text: pd.Series) -> pd.Series:
        return pd.Series(probabilities(model.weights, compression_gains(model, text.tolist())))

    return docs.withColumn("toxicity", toxicity("text"))
