"""Input tables: one Parquet file or folder per table inside a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RATING_TABLES = ("book_ratings", "test_ratings")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(data_dir, name))
