"""Reading a Parquet table as a file stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files at ``path`` (one file or a folder of files), oldest first.

    A single file is matched through a one-name glob with its parent folder as
    base path, since the file source lists folders.
    """
    path = path.rstrip("/")
    parent, name = path.rsplit("/", 1)
    reader = spark.readStream.schema(schema).option("basePath", parent).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
