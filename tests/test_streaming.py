"""The request streams survive restarts and agree with batch results."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.requests import first_arrivals
from shelfwise.plans.streams import STREAM_REQUEST_COUNTS_SQL
from shelfwise.plans.training import BOOSTED, FOREST, saved_model
from shelfwise.streaming.counts import count_request_stream, late_rows
from shelfwise.streaming.scoring import RESULT_COLUMNS, route_and_score, score_request_stream
from tests.oracle import rows_of, sql_rows


def _split_source(spark, data_dir):
    """The request table as two files in arrival order, in a new folder."""
    requests = spark.read.parquet(f"{data_dir}/title_requests.parquet")
    ordered = requests.withColumn("_s", F.unix_micros("received_at"))
    mid = ordered.approxQuantile("_s", [0.5], 0.0)[0]
    root = tempfile.mkdtemp(prefix="stream-src-")
    first = ordered.filter(F.col("_s") <= mid).drop("_s")
    second = ordered.filter(F.col("_s") > mid).drop("_s")
    return requests.schema, root, first, second


def test_scoring_restart_equals_batch(spark, sf001):
    schema, root, first, second = _split_source(spark, sf001)
    source = os.path.join(root, "requests")
    out = tempfile.mkdtemp(prefix="stream-out-")
    forest, boosted = saved_model(spark, sf001, FOREST), saved_model(spark, sf001, BOOSTED)
    first.coalesce(1).write.parquet(os.path.join(source, "part=1"))
    score_request_stream(spark, source, schema, forest, boosted, out, files_per_trigger=1)
    second.coalesce(1).write.parquet(os.path.join(source, "part=2"))
    got = score_request_stream(spark, source, schema, forest, boosted, out, files_per_trigger=1)
    again = score_request_stream(spark, source, schema, forest, boosted, out, files_per_trigger=1)
    requests = spark.read.parquet(f"{sf001}/title_requests.parquet")
    batch = first_arrivals(requests.select("request_id", "received_at", "model_kind", "book_title"))
    want = route_and_score(batch.withColumnRenamed("first_received_at", "received_at"), forest, boosted)
    want = want.select(*RESULT_COLUMNS)
    assert rows_of(got) == rows_of(want)
    assert rows_of(again) == rows_of(want)
    assert got.count() == requests.select("request_id").distinct().count()


def _shuffled_source(spark, data_dir):
    """The request table as six files in no order of arrival."""
    requests = spark.read.parquet(f"{data_dir}/title_requests.parquet")
    source = os.path.join(tempfile.mkdtemp(prefix="stream-src-"), "requests")
    requests.repartition(6, F.xxhash64("request_id", "received_at")).write.parquet(source)
    return requests, source


@pytest.mark.parametrize("files", [1, 2, 1000])
def test_counts_do_not_depend_on_batches(spark, sf001, files):
    requests, source = _shuffled_source(spark, sf001)
    got = count_request_stream(spark, source, requests.schema, tempfile.mkdtemp(prefix="stream-out-"), files)
    assert rows_of(got) == sql_rows(sf001, STREAM_REQUEST_COUNTS_SQL)


def test_scores_keep_the_first_arrival_of_shuffled_files(spark, sf001):
    requests, source = _shuffled_source(spark, sf001)
    forest, boosted = saved_model(spark, sf001, FOREST), saved_model(spark, sf001, BOOSTED)
    out = tempfile.mkdtemp(prefix="stream-out-")
    got = score_request_stream(spark, source, requests.schema, forest, boosted, out, files_per_trigger=1)
    first = requests.groupBy("request_id").agg(F.min("received_at"))
    assert Counter(got.select("request_id", "received_at").collect()) == Counter(first.collect())


def test_counts_restart_equals_sql(spark, sf001):
    schema, root, first, second = _split_source(spark, sf001)
    source = os.path.join(root, "requests")
    out = tempfile.mkdtemp(prefix="stream-out-")
    first.coalesce(1).write.parquet(os.path.join(source, "part=1"))
    count_request_stream(spark, source, schema, out, files_per_trigger=1)
    second.coalesce(1).write.parquet(os.path.join(source, "part=2"))
    got = count_request_stream(spark, source, schema, out, files_per_trigger=1)
    assert rows_of(got) == sql_rows(sf001, STREAM_REQUEST_COUNTS_SQL)
    late = late_rows(spark, out)
    requests = spark.read.parquet(f"{sf001}/title_requests.parquet")
    expected_late = requests.filter(
        F.col("requested_at").isNull()
        | (F.unix_micros("requested_at") < F.unix_micros("received_at") - 2 * 3600 * 1_000_000)
    )
    assert Counter(late.select(*requests.columns).collect()) == Counter(expected_late.collect())
