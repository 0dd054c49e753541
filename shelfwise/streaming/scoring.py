"""Scoring title requests as they arrive, each request once, across restarts.

Each micro-batch is handled in ``foreachBatch``:

1. within the batch, keep one row per ``request_id``: its first arrival;
2. drop ids already in the results table with an arrival no later than this one. The results table is partitioned
   by UTC day of first arrival and retries come within a short window, so
   only the partitions from the batch's first day minus that window are read;
3. route each request to the forest or the boosted model it names, score it
   and append it to the results table.

Step 2 makes every batch idempotent: a batch replayed after a failure finds
its rows already stored and appends nothing, so the results table holds each
request's earliest arrival once. A file read out of order can add an earlier
arrival of a stored request; readers of the table take the earliest one per
request. The stream's checkpoint records which files were read.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from shelfwise.functions.values import label_name, normalized_kind, utc_day
from shelfwise.operators.models import renamed_classifier
from shelfwise.operators.requests import first_arrivals
from shelfwise.streaming.sources import file_stream

RESULT_COLUMNS = ["request_id", "received_at", "model", "prediction", "label_name"]


def route_and_score(rows: DataFrame, forest: PipelineModel, boosted: PipelineModel, text: str = "book_title") -> DataFrame:
    """Adds ``model`` ('rf', 'gbt' or null), ``prediction`` and ``label_name``.

    Both models share the saved vocabulary, so titles are tokenized and
    counted once and each classifier adds its own column; the row's model
    kind picks one. A null title or an unknown kind gives null.
    """
    if forest.stages[-2].vocabulary != boosted.stages[-2].vocabulary:
        raise ValueError("forest and boosted model were trained on different vocabularies")
    features = PipelineModel(forest.stages[:-1]).transform(rows)
    scored = renamed_classifier(boosted, "_gbt").transform(renamed_classifier(forest, "_rf").transform(features))
    kind = normalized_kind("model_kind")
    model = F.when(kind.isin("rf", "gbt"), kind)
    pred = F.when(F.col(text).isNull(), F.lit(None).cast("double")).when(model == "rf", F.col("prediction_rf")).when(
        model == "gbt", F.col("prediction_gbt")
    )
    return scored.withColumn("model", model).withColumn("prediction", pred).withColumn("label_name", label_name(F.col("prediction")))


def _stored_arrivals(spark: SparkSession, results: str, since: dt.datetime) -> DataFrame | None:
    try:
        stored = spark.read.parquet(results)
    except AnalysisException:
        return None
    day = (since - dt.timedelta(days=1)).date()
    return stored.filter((F.col("day") >= F.lit(day)) & (F.col("received_at") >= F.lit(since))).groupBy("request_id").agg(
        F.min("received_at").alias("stored_at")
    )


def score_request_stream(spark: SparkSession, source: str, schema: StructType, forest: PipelineModel,
                         boosted: PipelineModel, out_dir: str, retry_window: dt.timedelta = dt.timedelta(hours=1),
                         files_per_trigger: int | None = None) -> DataFrame:
    """Run the scoring stream over ``source`` until it is caught up; returns the results table."""
    results, checkpoint = f"{out_dir}/results", f"{out_dir}/checkpoint"

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("request_id", "received_at", "model_kind", "book_title").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            first_seen = batch.agg(F.min("received_at")).collect()[0][0]
            if first_seen is None:
                return
            new = first_arrivals(batch).withColumnRenamed("first_received_at", "received_at")
            stored = _stored_arrivals(spark, results, first_seen - retry_window)
            if stored is not None:
                new = new.join(stored, "request_id", "left").filter("stored_at is null or received_at < stored_at")
            scored = route_and_score(new, forest, boosted).select(*RESULT_COLUMNS)
            scored.withColumn("day", utc_day("received_at")).write.mode("append").partitionBy("day").parquet(results)
        finally:
            batch.unpersist()

    query = (
        file_stream(spark, source, schema, files_per_trigger)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    try:
        earliest = F.min_by(F.struct(*RESULT_COLUMNS), F.col("received_at")).alias("first")
        return spark.read.parquet(results).groupBy("request_id").agg(earliest).select("first.*")
    except AnalysisException:
        return spark.createDataFrame([], "request_id long, received_at timestamp, model string, prediction double, label_name string")
