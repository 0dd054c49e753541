"""Scoring requests: collapsing retries and replays to one row per request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_arrivals(requests: DataFrame) -> DataFrame:
    """One row per ``request_id`` with its first and last arrival, arrival count and first row's fields.

    Rows sharing ``request_id`` and ``received_at`` are equal, so taking the
    fields at the minimum ``received_at`` is deterministic. A retry touches a
    handful of rows, so the aggregation has no hot key.
    """
    fields = [c for c in requests.columns if c not in ("request_id", "received_at")]
    first = requests.groupBy("request_id").agg(
        F.min_by(F.struct(*fields), F.col("received_at")).alias("_f") if fields else F.lit(None).alias("_f"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("arrivals"),
    )
    return first.select(
        "request_id", "first_received_at", "last_received_at", "arrivals", *[F.col(f"_f.{c}").alias(c) for c in fields]
    )
