"""Cleaning a labelled rating table.

A clean row has a title, an author, a readable rating and a readable label,
and the label is 0 or 1. Blank titles and repeated rows stay: each copy of a
repeated row is a row of its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.hashing import unit_hash
from shelfwise.functions.values import parse_number

TITLE = "book_title"
AUTHOR = "book_author"
RATING = "book_rating"
LABEL = "should_read"
INDEX = "row_index"

# Why a row is rejected, in the order the checks are applied.
REJECT_REASONS = ("null_title", "null_author", "bad_rating", "bad_label", "label_out_of_range")
CLEAN = "clean"


def drop_columns(df: DataFrame, names: list[str] | tuple[str, ...]) -> DataFrame:
    """Remove the listed columns; names the table does not have are ignored."""
    return df.drop(*names)


def cast_numbers(df: DataFrame, columns: tuple[str, ...] = (RATING, LABEL)) -> DataFrame:
    """Read rating and label text as doubles in place; unreadable text becomes null."""
    return df.withColumns({c: parse_number(F.col(c)) for c in columns})


def drop_nulls(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any column (or in ``subset``); empty strings stay."""
    return df.dropna(how="any", subset=subset)


def filter_label(df: DataFrame, value: float = 1, label: str = LABEL) -> DataFrame:
    """Rows of one class; a null label never matches."""
    return df.filter(F.col(label) == value)


def union_classes(df: DataFrame, label: str = LABEL, classes: tuple[float, ...] = (1, 0)) -> DataFrame:
    """The rows of each class appended in turn, repeats kept; rows of other labels go."""
    parts = [filter_label(df, v, label) for v in classes]
    return reduce(lambda a, b: a.unionByName(b), parts)


def keep_classes(df: DataFrame, label: str = LABEL, classes: tuple[float, ...] = (0, 1)) -> DataFrame:
    """The same rows as :func:`union_classes` in one scan."""
    return df.filter(F.col(label).isin(*classes))


# The columns a clean row needs filled in.
REQUIRED = (TITLE, AUTHOR, RATING, LABEL)


def clean(df: DataFrame, required: Sequence[str] = REQUIRED) -> DataFrame:
    """The clean rows of a raw rating table, rating and label as doubles.

    Only the required columns are checked, with plain null tests, so a
    job that needs a few columns reads only those from the scan and the null
    tests reach the Parquet reader. ``required`` holds at least the label.
    """
    typed = cast_numbers(df, tuple(c for c in (RATING, LABEL) if c in required))
    filled = [F.col(c).isNotNull() for c in required if c != LABEL]
    return typed.filter(reduce(Column.__and__, [*filled, F.col(LABEL).isin(0, 1)]))


def rejection_reason() -> Column:
    """The first failing check of a raw row, or ``'clean'``."""
    rating = parse_number(F.col(RATING))
    label = parse_number(F.col(LABEL))
    return (
        F.when(F.col(TITLE).isNull(), "null_title")
        .when(F.col(AUTHOR).isNull(), "null_author")
        .when(rating.isNull(), "bad_rating")
        .when(label.isNull(), "bad_label")
        .when(~label.isin(0, 1), "label_out_of_range")
        .otherwise(CLEAN)
    )


def tag_rows(raw: DataFrame) -> DataFrame:
    """Every raw row with rating and label as doubles and a ``reason`` column."""
    return cast_numbers(raw.withColumn("reason", rejection_reason()))


def sample_rows(df: DataFrame, fraction: float = 0.3, seed: int = 100) -> DataFrame:
    """Keep each row, each copy of a repeated row on its own, with probability ``fraction``.

    The draw is a seeded hash of the row's values and its copy number, so the
    same seed and input give the same rows whatever the partitioning. Copies
    are counted with a partial aggregation before the shuffle.
    """
    cols = df.columns
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    copies = groups.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"))
    draw = unit_hash(seed, *[F.col(c) for c in cols], F.col("_copy"))
    return copies.filter(draw < fraction).drop("_copy")
