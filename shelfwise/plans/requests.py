"""Jobs over the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.requests import first_arrivals
from shelfwise.sources.tables import read_table


def dedupe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request: first and last arrival, number of arrivals and the first row's fields."""
    requests = read_table(spark, data_dir, "title_requests")
    return first_arrivals(requests.select("request_id", "received_at", "requested_at", "model_kind", "book_title"))


DEDUPE_REQUESTS_SQL = """
WITH g AS (
  SELECT request_id, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
         CAST(count(*) AS BIGINT) AS arrivals,
         arg_min({'requested_at': requested_at, 'model_kind': model_kind, 'book_title': book_title}, received_at) AS f
  FROM title_requests GROUP BY request_id)
SELECT request_id, first_received_at, last_received_at, arrivals,
       f.requested_at AS requested_at, f.model_kind AS model_kind, f.book_title AS book_title
FROM g
"""
