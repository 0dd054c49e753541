"""Shared pieces of the jobs: reading the rating tables, output folders, reference SQL parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import metrics as M
from shelfwise.operators.cleaning import LABEL, REQUIRED, TITLE, clean
from shelfwise.session import data_key, work_dir
from shelfwise.sources.csv import csv_header, read_csv
from shelfwise.sources.tables import read_table


def output_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Folder for job ``name``'s outputs over the tables of ``data_dir``."""
    return work_dir(spark, data_key(data_dir), name)


def clean_table(spark: SparkSession, data_dir: str, table: str = "book_ratings") -> DataFrame:
    """The clean rows of a rating table (``book_ratings`` or ``test_ratings``)."""
    return clean(read_table(spark, data_dir, table))


class MissingColumns(ValueError):
    """A file lacks columns that a job needs; ``columns`` names them."""

    def __init__(self, path: str, columns: list[str]) -> None:
        super().__init__(f"{path} has no column {', '.join(columns)}")
        self.columns = columns


def labelled_file(spark: SparkSession, path: str, required: Sequence[str] = (TITLE, LABEL)) -> DataFrame:
    """The clean rows of labelled CSV files, columns found by header name, in any order and among others.

    Author and rating must be filled in where the file has them. A missing
    ``required`` column raises :class:`MissingColumns`.
    """
    header = csv_header(spark, path)
    missing = [c for c in required if c not in header]
    if missing:
        raise MissingColumns(path, missing)
    present = [c for c in REQUIRED if c in header]
    return clean(read_csv(spark, path, ", ".join(f"{c} string" for c in present)), present)


def measured(scored: DataFrame, **names: str | int) -> DataFrame:
    """Confusion counts and rates of scored rows in one row, after ``names`` as columns and the number of rows."""
    rows = sum((F.col(c) for c in M.COUNT_COLUMNS), F.lit(0)).cast("long").alias("test_rows")
    return M.binary_metrics(scored, LABEL, "prediction").select(
        *[F.lit(value).alias(name) for name, value in names.items()], rows, *M.COUNT_COLUMNS, *M.RATE_COLUMNS
    )


def titles_with_labels(rows: DataFrame) -> DataFrame:
    """Each distinct title once, with how many of its clean rows carry either label: ``positives``, ``negatives``."""
    return rows.groupBy(TITLE).agg(
        F.count_if(F.col(LABEL) == 1).alias("positives"), F.count_if(F.col(LABEL) == 0).alias("negatives")
    )


# Reference SQL (DuckDB) fragments: the numeric reading of rating and label
# text, and the clean rows of a rating table.
NUMBER_SQL = (
    "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(trim({c}) AS DOUBLE) END"
)


def parsed_sql(table: str) -> str:
    return (
        f"SELECT row_index, user_id, isbn, book_title, book_author, "
        f"{NUMBER_SQL.format(c='book_rating')} AS book_rating, "
        f"{NUMBER_SQL.format(c='should_read')} AS should_read FROM {table}"
    )


def clean_sql(table: str) -> str:
    return (
        f"SELECT * FROM ({parsed_sql(table)}) p WHERE book_title IS NOT NULL AND book_author IS NOT NULL "
        f"AND book_rating IS NOT NULL AND should_read IN (0, 1)"
    )


def tokens_sql(text: str) -> str:
    return f"regexp_extract_all(lower({text}), '[a-z0-9_]+')"
