"""Vector searches against comparing every query with every vector."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import vectors
from shelfwise.llm.exact_top_k import exact_top_k, no_random_access
from shelfwise.llm.tree_search import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.fixture(scope="module")
def rows():
    """Clustered vectors, one of them repeated 300 times, and rows that take no part."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    x = (centres[rng.integers(0, 12, 3000)] + 0.3 * rng.normal(size=(3000, 16))).astype(np.float32)
    x[500:800] = x[500]
    good = [(i, v.tolist(), "s") for i, v in enumerate(x)]
    nan, gap = [float("nan")] * 16, [None, *[1.0] * 15]
    return good, [(5000, None, "s"), (5020, nan, "s"), (5040, gap, None), (None, [1.0] * 16, "s"), (5060, [], "s")]


def plain_best(x: np.ndarray, k: int) -> dict[int, list[int]]:
    ids = np.arange(len(x))
    best = {}
    for q in range(0, len(x), 20):
        scores = (x * x[q]).sum(axis=1)
        order = np.lexsort((ids, -scores))
        best[q] = order[order != q][:k].tolist()
    return best


def found_by(df) -> dict[int, list[int]]:
    found: dict[int, list[int]] = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r["rank"] == len(found[r.query_id])
    return found


def test_exact_top_k_equals_comparing_all(spark, rows, monkeypatch):
    monkeypatch.setattr(vectors, "VECTOR_BLOCK", 500)
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 60)
    good, bad = rows
    found = found_by(exact_top_k(spark.createDataFrame(good + bad, SCHEMA), F.col("vec_id") % 20 == 0))
    assert found == plain_best(np.floor(64 * np.array([v for _, v, _ in good])), 20)


def test_reading_stops_before_the_lists_end():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(2000, 64))
    x = np.floor(64 * x / np.linalg.norm(x, axis=1, keepdims=True))
    ids = np.arange(len(x))
    found = no_random_access(x[::20], x, ids[::20], ids, 20)
    wanted = plain_best(x, 20)
    assert {20 * q: hits.tolist() for q, hits, *_ in found} == wanted
    assert np.mean([depth < 1 for *_, depth in found]) > 0.9


def test_tree_search_finds_most_neighbours(spark, rows):
    good, bad = rows
    table = spark.createDataFrame([*good, *bad, (5080, [0.0] * 16, "s")], SCHEMA)
    found = found_by(nearest_neighbours(table, F.col("vec_id") % 20 == 0))
    wanted = plain_best(np.array([v for _, v, _ in good]), 20)
    assert found.keys() == wanted.keys() and all(len(v) == 20 for v in found.values())
    met = sum(len(set(found[q]) & set(wanted[q])) for q in wanted)
    assert met / (20 * len(wanted)) >= 0.93


@pytest.mark.parametrize("search", [exact_top_k, nearest_neighbours])
def test_small_tables(spark, search):
    is_query = F.col("vec_id") % 20 == 0
    few = spark.createDataFrame([(i, [1.0, float(i)], "s") for i in range(5)], SCHEMA)
    assert found_by(search(few, is_query)) == {0: [1, 2, 3, 4]}
    assert search(few.where("vec_id = 0"), is_query).count() == 0
    assert search(few.where("false"), is_query).count() == 0
