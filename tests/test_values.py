"""Number parsing, class names and UTC day/hour helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfwise.functions.values import label_name, parse_integer, parse_number, utc_day, utc_hour


def test_parse_number_examples(spark):
    texts = ["\t7\u00a0\n", "7.0", "1.0", "-1", "", "n/a", "yes", None, "NaN", ".5", "1e2", "7 7"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [7.0, 7.0, 1.0, -1.0, None, None, None, None, None, 0.5, 100.0, None]


def test_parse_integer_examples(spark):
    texts = ["5", " 10 ", "-2", "five", "", None, "5.0", "31"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(parse_integer("t")).collect()] == [5, 10, -2, None, None, None, None, 31]


def test_label_name(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (-1.0,), (None,)], "v double")
    got = [r[0] for r in df.select(label_name("v")).collect()]
    assert got == ["Shouldn't Read", "Should Read", "Should Read", "Should Read", None]


def test_utc_day_and_hour_ignore_session_zone(spark):
    ts = dt.datetime(2026, 1, 5, 23, 30, 5, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        day = df.select(utc_day("ts")).collect()[0][0]
        hour = df.select(F.unix_seconds(utc_hour("ts"))).collect()[0][0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert day == dt.date(2026, 1, 5)
    assert hour == int(dt.datetime(2026, 1, 5, 23, tzinfo=dt.timezone.utc).timestamp())
