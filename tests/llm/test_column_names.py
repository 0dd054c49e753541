"""Operators keep columns whose names they use themselves, and documents that share an id."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfwise.llm.jobs import default_tokenizer
from shelfwise.llm.line_dedup import drop_shared_lines
from shelfwise.llm.mixing import mix_sources
from shelfwise.llm.near_duplicates import drop_near_duplicates
from shelfwise.llm.packing import pack, token_pieces

CLASHING = [
    "row_key", "rebuilt", "shared_lines", "rank", "run", "piece_row", "runs", "rank_part", "mixing_draw", "mixed_source",
    "near_duplicate_key", "row_id", "text_key", "others", "part.with.dots",
]


@pytest.fixture(scope="module")
def clashing(spark):
    docs = spark.createDataFrame([(i, f"line {i}\nshared", "ab"[i % 2]) for i in range(30)], "doc_id long, text string, source string")
    return docs.select("*", *[(F.col("doc_id") * 10).alias(name) for name in CLASHING])


@pytest.mark.parametrize("operator", [drop_shared_lines, mix_sources, lambda d: drop_near_duplicates(d, 1, 100)])
def test_documents_keep_their_columns(clashing, operator):
    found = operator(clashing)
    rows = found.collect()
    assert len(rows) == 30 and found.columns[: len(clashing.columns)] == clashing.columns
    assert all(r[name] == r.doc_id * 10 for r in rows for name in CLASHING)


def test_pieces_keep_their_columns(clashing):
    pieces = token_pieces(clashing, default_tokenizer()).select("*", *[(F.col("doc_id") * 10).alias(name) for name in CLASHING])
    rows = pack(pieces).collect()
    assert len(rows) == 30 and all(r[name] == r.doc_id * 10 for r in rows for name in CLASHING)


def test_texts_that_share_an_id_stay(spark):
    rows = [(1, "one text about rain and wind"), (1, "quite another text about bread"), (0, "quite another text about bread"), (1, "one text about rain and wind")]
    found = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 80).collect()
    assert sorted(map(tuple, found)) == [(0, rows[1][1]), (1, rows[0][1])]
