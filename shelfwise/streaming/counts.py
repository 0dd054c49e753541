"""Hourly request counts per model kind from the request stream, with late rows set aside.

A row is late when its client time is missing or more than two hours before
arrival. On-time and late rows each go to a table of their own through a
file-sink query; both keep checkpoints, so a restart neither loses nor repeats
a row. Requests are then counted from the on-time table as a whole: files may
come in any order and in any number of batches, and a request still counts
once, by its earliest on-time row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.functions.values import normalized_kind, utc_hour
from shelfwise.streaming.sources import file_stream

LATE_AFTER_SECONDS = 2 * 3600


def is_late(requested: Column, received: Column) -> Column:
    return requested.isNull() | (F.unix_micros(requested) < F.unix_micros(received) - LATE_AFTER_SECONDS * 1_000_000)


def kind_bucket(c: str = "model_kind") -> Column:
    k = normalized_kind(c)
    return F.when(k.isin("rf", "gbt"), k).otherwise(F.lit("other"))


def count_request_stream(spark: SparkSession, source: str, schema: StructType, out_dir: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Run both queries over ``source`` until caught up; returns the hourly counts."""
    stream = file_stream(spark, source, schema, files_per_trigger)
    late = is_late(F.col("requested_at"), F.col("received_at"))
    queries = [
        rows.writeStream.format("parquet").option("path", f"{out_dir}/{name}")
        .option("checkpointLocation", f"{out_dir}/checkpoint_{name}").trigger(availableNow=True).start()
        for name, rows in (("late", stream.filter(late)), ("on_time", stream.filter(~late)))
    ]
    for query in queries:
        query.awaitTermination()
    on_time = spark.read.schema(schema).parquet(f"{out_dir}/on_time")
    earliest = on_time.groupBy("request_id").agg(
        F.min(F.struct("received_at", "requested_at", "model_kind")).alias("first")
    )
    return (
        earliest.select("first.*")
        .groupBy(utc_hour("requested_at").alias("window_start"), kind_bucket().alias("kind"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def late_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/late")
