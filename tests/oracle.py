"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb

TABLES = ("book_ratings", "test_ratings", "title_requests", "tree_dumps", "train_runs", "stop_words")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def sql_rows(data_dir: str, sql: str) -> Counter:
    con = duck(data_dir)
    return Counter(tuple(_norm(v) for v in r) for r in con.sql(sql).fetchall())


def assert_same(df, data_dir: str, sql: str) -> None:
    got, want = rows_of(df), sql_rows(data_dir, sql)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ: {sum((want - got).values())} missing, e.g. {missing}; "
                             f"{sum((got - want).values())} extra, e.g. {extra}")
