"""CSV files with a header that round-trip every value.

Titles carry embedded newlines, quotes, commas and padding, so the writer
quotes with ``"`` escaped as ``""``, keeps white space, writes nulls as empty
fields and empty strings as ``""``; the reader parses multi-line records with
an explicit schema. The CSV parser reports a quoted empty field through its
``emptyValue`` setting, which the reader sets to a marker and turns back into
an empty string, so null and empty text stay apart. A multi-line CSV file
cannot be split, so the writer keeps one file per partition of the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# What the parser returns for a quoted empty field; mapped back to ''.
EMPTY_MARKER = "\u0000\u0001empty\u0001\u0000"

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": EMPTY_MARKER,
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV files with a header, replacing an earlier output."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """The column names of CSV files."""
    return spark.read.options(**READ_OPTIONS).csv(path).columns


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read CSV files with a header; without a schema, types are inferred.

    With a schema its columns are found by their names in the header, in any
    order and among others; a missing one raises ``ValueError``.
    """
    reader = spark.read.options(**READ_OPTIONS)
    if schema is None:
        df = reader.option("inferSchema", "true").csv(path)
        fields = df.schema.fields
    else:
        df = reader.csv(path)
        fields = (schema if isinstance(schema, StructType) else StructType.fromDDL(schema)).fields
        missing = [f.name for f in fields if f.name not in df.columns]
        if missing:
            raise ValueError(f"{path} has no column {', '.join(missing)}")

    def value(name: str) -> Column:
        return F.col(f"`{name}`")

    return df.select(
        *[
            F.when(value(f.name) == EMPTY_MARKER, F.lit("")).otherwise(value(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType) else value(f.name).cast(f.dataType).alias(f.name)
            for f in fields
        ]
    )
