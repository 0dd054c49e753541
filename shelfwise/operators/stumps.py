"""One-split trees on term presence, computed exactly from per-term row counts.

A one-split tree on "does the title contain term t" only needs, per term,
how many rows of each kind contain it. Those counts come from one
aggregation over the exploded distinct tokens of each row; the gains are
then closed-form expressions over integers, so the result does not depend on
summation order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def gini(pos: Column, n: Column) -> Column:
    p1 = pos / n
    return 1 - (1 - p1) * (1 - p1) - p1 * p1


def best_row(df: DataFrame, gain: str = "gain") -> DataFrame:
    """The row of largest gain, ties to the smallest term_index."""
    order = Window.orderBy(F.desc(gain), F.asc("term_index"))
    return df.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") == 1).drop("_r")


def gini_split(stats: DataFrame, n: Column, pos: Column) -> DataFrame:
    """Gini gain of splitting on each term; ``stats`` has ``term_index, term, n_with, pos_with``.

    ``n`` and ``pos`` are the total and positive row counts.
    """
    s = stats.select(
        "term_index", "term", "n_with", "pos_with",
        (n - F.col("n_with")).alias("n_without"), (pos - F.col("pos_with")).alias("pos_without"),
        n.alias("_n"), pos.alias("_pos"),
    ).filter((F.col("n_with") > 0) & (F.col("n_without") > 0))
    gain = (
        gini(F.col("_pos"), F.col("_n"))
        - F.col("n_with") / F.col("_n") * gini(F.col("pos_with"), F.col("n_with"))
        - F.col("n_without") / F.col("_n") * gini(F.col("pos_without"), F.col("n_without"))
    )
    def share(p: Column, k: Column) -> Column:
        return F.when(p / k > 0.5, F.lit(1.0)).otherwise(F.lit(0.0))

    return s.select(
        "term_index", "term", gain.alias("gain"), "n_with", "n_without", "pos_with", "pos_without",
        share(F.col("pos_with"), F.col("n_with")).alias("prediction_with"),
        share(F.col("pos_without"), F.col("n_without")).alias("prediction_without"),
    )


def weighted_moments(counts: list[Column], values: list[float]) -> tuple[Column, Column, Column]:
    """Row count, sum and sum of squares of a target that takes ``values[i]`` on ``counts[i]`` rows."""
    n = sum(counts[1:], counts[0])
    s = sum((c * v for c, v in zip(counts[1:], values[1:])), counts[0] * values[0])
    q = sum((c * (v * v) for c, v in zip(counts[1:], values[1:])), counts[0] * (values[0] * values[0]))
    return n, s, q


def variance(n: Column, s: Column, q: Column) -> Column:
    return q / n - (s / n) * (s / n)
