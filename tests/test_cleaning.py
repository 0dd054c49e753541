"""Cleaning, quarantine reasons, label filters and the seeded sample."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from shelfwise.operators.cleaning import (
    clean, drop_columns, keep_classes, rejection_reason, sample_rows, tag_rows, union_classes, cast_numbers,
    drop_nulls,
)

SCHEMA = "row_index long, user_id long, isbn string, book_title string, book_author string, book_rating string, should_read string"

# Made-up rows covering each way a row can be rejected.
ROWS = [
    (0, 1, "B1", "The Blue Harbor", "Ann", "9", "1"),
    (1, 2, "B2", 'Blue Sky, "Blue" Sea', "Bo", " 8 ", "1.0"),
    (2, 3, "B3", "The Keeper's Garden", "Cy", "7.0", "1"),
    (3, 4, "B4", "A Dull Manual", "Di", "2", "0"),
    (4, 5, "B5", "  ", "Ed", "3", "0.0"),
    (5, 6, "B6", "!!!", "Fa", "1", "0"),
    (6, 7, "B7", None, "Gi", "5", "1"),
    (7, 8, "B8", "No Author", None, "5", "1"),
    (8, 9, "B9", "Missing Rating", "Hu", "n/a", "1"),
    (9, 10, "B10", "Other Class", "Io", "6", "2"),
    (10, 11, "B11", "No Label", "Ju", "4", ""),
    (11, 12, "B12", "Yes Label", "Ka", "4", "yes"),
    (12, 13, "B13", "Minus", "Lu", "4", "-1"),
    (3, 4, "B4", "A Dull Manual", "Di", "2", "0"),
]


def raw(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_clean_keeps_blank_titles_and_copies(spark):
    rows = clean(raw(spark)).collect()
    assert Counter(r.row_index for r in rows) == Counter({0: 1, 1: 1, 2: 1, 3: 2, 4: 1, 5: 1})
    assert {r.should_read for r in rows} == {0.0, 1.0}


def test_reasons_in_order(spark):
    got = dict(raw(spark).select("row_index", rejection_reason().alias("r")).distinct().collect())
    assert got[6] == "null_title" and got[7] == "null_author" and got[8] == "bad_rating"
    assert got[10] == "bad_label" and got[11] == "bad_label"
    assert got[9] == "label_out_of_range" and got[12] == "label_out_of_range"
    assert all(got[i] == "clean" for i in (0, 1, 2, 3, 4, 5))


def test_reasons_and_clean_rows_add_up(spark):
    tagged = tag_rows(raw(spark))
    assert tagged.count() == len(ROWS)
    assert tagged.filter(F.col("reason") == "clean").count() == clean(raw(spark)).count()


def test_union_equals_single_scan_filter(spark):
    typed = drop_nulls(cast_numbers(raw(spark)))
    assert Counter(union_classes(typed).collect()) == Counter(keep_classes(typed).collect())


def test_drop_columns_ignores_absent_names(spark):
    assert drop_columns(raw(spark), ["row_index", "_c0"]).columns == [
        "user_id", "isbn", "book_title", "book_author", "book_rating", "should_read"
    ]


def test_sample_is_partition_independent_and_bounded(spark):
    df = spark.range(20000).select(
        F.col("id").alias("row_index"), (F.col("id") % 7).alias("k"), F.lit("x").alias("s")
    )
    dup = df.unionByName(df.filter(F.col("row_index") < 2000))
    a = Counter(sample_rows(dup.repartition(3), 0.3, 100).collect())
    b = Counter(sample_rows(dup.repartition(11), 0.3, 100).collect())
    assert a == b
    n = dup.count()
    assert abs(sum(a.values()) - 0.3 * n) <= 4 * math.sqrt(0.21 * n) + 1
    full = Counter(dup.collect())
    assert all(full[r] >= c for r, c in a.items())
