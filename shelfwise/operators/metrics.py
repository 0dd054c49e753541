"""Two-class evaluation as Spark aggregations.

Everything derives from one global aggregation that counts the four cells of
the confusion matrix (a partial count per task, then one tiny merge), so
labels and predictions never travel to the driver. Class 1 is positive and
a zero denominator gives 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.values import NEGATIVE_NAME, POSITIVE_NAME

COUNT_COLUMNS = ("tn", "fp", "fn", "tp")
RATE_COLUMNS = ("accuracy", "precision", "recall", "f1")


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row ``tn, fp, fn, tp``; all four are present even when zero."""
    y, p = F.col(label), F.col(prediction)
    return df.agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )


def title_counts(positives: str, negatives: str, prediction: str) -> list[Column]:
    """Sums of the four cells where each row stands for so many positive and negative ones of one prediction."""

    def cell(rows: str, predicted: int, name: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col(prediction) == predicted, F.col(rows))), F.lit(0)).cast("long").alias(name)

    return [cell(negatives, 0, "tn"), cell(negatives, 1, "fp"), cell(positives, 0, "fn"), cell(positives, 1, "tp")]


def rate_columns() -> list[Column]:
    tn, fp, fn, tp = (F.col(c) for c in COUNT_COLUMNS)
    return [
        _ratio(tp + tn, tn + fp + fn + tp).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    ]


def with_rates(counts: DataFrame) -> DataFrame:
    """Adds accuracy, precision, recall and F1 to a table of confusion counts."""
    return counts.select("*", *rate_columns())


def binary_metrics(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """One row of confusion counts and the four rates."""
    return with_rates(confusion_counts(df, label, prediction))


def confusion_matrix(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Four rows ``label, prediction, rows``, one per cell, zero-filled."""
    counts = confusion_counts(df, label, prediction)
    return counts.select(
        F.inline(
            F.array(
                F.struct(F.lit(0.0).alias("label"), F.lit(0.0).alias("prediction"), F.col("tn").alias("rows")),
                F.struct(F.lit(0.0).alias("label"), F.lit(1.0).alias("prediction"), F.col("fp").alias("rows")),
                F.struct(F.lit(1.0).alias("label"), F.lit(0.0).alias("prediction"), F.col("fn").alias("rows")),
                F.struct(F.lit(1.0).alias("label"), F.lit(1.0).alias("prediction"), F.col("tp").alias("rows")),
            )
        )
    )


def classification_report(counts: DataFrame, negative: str = NEGATIVE_NAME, positive: str = POSITIVE_NAME) -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and support-weighted averages."""
    tn, fp, fn, tp = (F.col(c) for c in COUNT_COLUMNS)
    s0, s1 = tn + fp, tp + fn
    p0, r0, f0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp), _ratio(2 * tn, 2 * tn + fn + fp)
    p1, r1, f1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn), _ratio(2 * tp, 2 * tp + fp + fn)
    total = s0 + s1

    def weighted(a: Column, b: Column) -> Column:
        return _ratio(a * s0 + b * s1, total)

    def row(name: str, p: Column, r: Column, f: Column, s: Column) -> Column:
        return F.struct(
            F.lit(name).alias("row_name"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
            s.cast("bigint").alias("support"),
        )

    return counts.select(
        F.inline(
            F.array(
                row(negative, p0, r0, f0, s0),
                row(positive, p1, r1, f1, s1),
                row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
                row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), total),
            )
        )
    )
