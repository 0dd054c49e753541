"""Streaming jobs over the request table, read as a stream of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans.common import output_dir
from shelfwise.plans.training import BOOSTED, FOREST, saved_model
from shelfwise.sources.tables import read_table, table_path
from shelfwise.streaming.counts import count_request_stream
from shelfwise.streaming.scoring import score_request_stream

# Files read per micro-batch, so catching up on a large backlog runs in bounded batches.
FILES_PER_TRIGGER = 1000


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct request scored once by the model it names (forest or boosted trees)."""
    schema = read_table(spark, data_dir, "title_requests").schema
    return score_request_stream(
        spark, table_path(data_dir, "title_requests"), schema, saved_model(spark, data_dir, FOREST),
        saved_model(spark, data_dir, BOOSTED), output_dir(spark, data_dir, "request_scores"),
        files_per_trigger=FILES_PER_TRIGGER,
    )


def stream_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time requests per UTC hour and model kind; late rows go to a side table."""
    schema = read_table(spark, data_dir, "title_requests").schema
    return count_request_stream(spark, table_path(data_dir, "title_requests"), schema,
                                output_dir(spark, data_dir, "request_counts"), files_per_trigger=FILES_PER_TRIGGER)


STREAM_REQUEST_COUNTS_SQL = """
WITH t AS (SELECT * FROM title_requests
           WHERE requested_at IS NOT NULL AND requested_at >= received_at - INTERVAL 2 HOUR),
g AS (SELECT request_id, arg_min({'requested_at': requested_at, 'model_kind': model_kind}, received_at) AS r
      FROM t GROUP BY request_id),
f AS (SELECT request_id, r.requested_at AS requested_at, r.model_kind AS model_kind FROM g)
SELECT date_trunc('hour', requested_at) AS window_start,
       CASE WHEN lower(trim(model_kind)) IN ('rf', 'gbt') THEN lower(trim(model_kind)) ELSE 'other' END AS kind,
       CAST(count(*) AS BIGINT) AS requests
FROM f GROUP BY 1, 2
"""
