"""CSV files keep every value: null and empty apart, newlines, quotes, padding, long text."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from shelfwise.sources.csv import read_csv, write_csv

SCHEMA = "id long, t string, n string"

# Made-up values that a naive CSV round trip would change.
VALUES = [
    (1, None, "7"), (2, "", " 7 "), (3, "line\nbreak", ""), (4, 'say "hi", world', None),
    (5, "  padded  ", "x"), (6, "Café Müller", "1.0"), (7, "1984", "0"), (8, "w" * 10000, "1"),
    (9, "crlf\r\nend", "n/a"), (10, '""', ","), (1, None, "7"),
]


def test_round_trip_is_exact(spark):
    df = spark.createDataFrame(VALUES, SCHEMA).repartition(3)
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert Counter(back.collect()) == Counter(df.collect())


def test_columns_are_found_by_name(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/books.csv"
    with open(path, "w") as file:
        file.write("n,extra,t,id\n7,x,A title,1\n")
    assert read_csv(spark, path, SCHEMA).collect() == [(1, "A title", "7")]
    with pytest.raises(ValueError, match="missing_one"):
        read_csv(spark, path, "id long, missing_one string")
