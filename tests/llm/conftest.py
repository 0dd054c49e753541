"""Documents the operators must take in their stride, made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, count string, label string, line string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty, blank and very long texts, repeated rows, extra columns with common names."""
    rows = [
        (1, None, "en", "a", None, "x", None, "y"),
        (2, "", None, "a", 0, None, "z", None),
        (3, " \n\t ", "en", None, 4, "x", "z", "y"),
        (4, "one", "en", "b", 3, "x", "z", "y"),
        (5, "the same words again " * 5, "en", "b", 3, "x", "z", "y"),
        (5, "the same words again " * 5, "en", "b", 3, "x", "z", "y"),
        (6, "the same words again " * 5, "en", "b", 3, "x", "z", "y"),
        (None, "a row without an id but with words", "en", None, None, None, None, None),
        (2**60 + 1, "word " * 60_000, "en", "c", 300_000, "x", "z", "y"),
        (8, "é" * 50_000, "fr", "c", 50_000, "x", "z", "y"),
        (9, "***\n!!! 123", "fr", "c", 11, "x", "z", "y"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
