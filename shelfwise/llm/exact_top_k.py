"""Exact top-k inner products by reading sorted lists and bounding what is unread."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.shipping import ship_by_value
from shelfwise.llm import vectors as blocks
from shelfwise.llm.tables import saved
from shelfwise.llm.vectors import best_in_cells, first_k, packed_vector

# Shares of every list read before bounds are looked at again; most queries can stop at about 0.9.
DEPTHS = (0.25, 0.5, 0.75, 0.85, 0.9, 0.95, 1.0)
_QUERIES_AT_ONCE = 256


def exact_top_k(embeddings: DataFrame, is_query: Column, k: int = 20, levels: int = 64) -> DataFrame:
    """Each query's ``k`` highest integer inner products among all other vectors.

    ``embeddings`` has ``vec_id`` and ``embedding``; components become
    ``floor(levels * x)``. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score`` (long); ties go to the smaller ``vec_id``. Vectors that are null,
    empty or hold null or non-finite components take no part, nor do rows
    without ``vec_id``; a query doesn't find rows with its own id. Repeated
    rows are found as often as they occur. All vectors must be of one length,
    and scores must stay below 2**53.

    Within a block of vectors every dimension is a list sorted by its
    component, read from the end that the query's sign favours. Vectors not yet
    seen in a list count there with the list's last value read (upper bound) or
    its worst value (lower bound). Reading stops for a query when few vectors'
    upper bounds reach the k-th lower bound; their scores are then resolved.
    """
    ship_by_value(__name__)
    ship_by_value(blocks.__name__)
    packed = packed_vector("embedding", lambda x: np.floor(levels * x))
    rows = saved(
        embeddings.where("vec_id is not null")
        .select("vec_id", packed.alias("vector"), is_query.alias("is_query"), F.lit(0).alias("leaf"))
        .where("vector is not null")
    )
    queries = rows.where("is_query").select("leaf", F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
    queries = queries.dropDuplicates(["query_id"])

    def search(q: np.ndarray, x: np.ndarray, query_ids: np.ndarray, vec_ids: np.ndarray) -> tuple:
        found = [
            (at + i, hits, scores)
            for at in range(0, len(q), _QUERIES_AT_ONCE)
            for i, hits, scores, _ in no_random_access(
                q[at : at + _QUERIES_AT_ONCE], x, query_ids[at : at + _QUERIES_AT_ONCE], vec_ids, k
            )
        ]
        which = np.repeat([i for i, _, _ in found], [len(hits) for _, hits, _ in found]).astype(int)
        return which, np.concatenate([h for _, h, _ in found]), np.concatenate([s for _, _, s in found])

    return best_in_cells(queries, rows.select("leaf", "vec_id", "vector"), k, search, "long")


def no_random_access(q: np.ndarray, x: np.ndarray, query_ids: np.ndarray, vec_ids: np.ndarray, k: int) -> list:
    """(query, positions, scores, depth) of each query's best ``k`` rows of ``x``, leaving out its own id.

    The depth is the share of the lists read for the query.
    """
    lists = np.sort(x, axis=0)
    lowest, highest = lists[0], lists[-1]
    positive, negative = np.maximum(q, 0), np.minimum(q, 0)
    open_queries = np.arange(len(q))
    done = []
    for depth in DEPTHS:
        read = max(1, int(depth * len(x)))
        from_top, from_bottom = lists[-read], lists[read - 1]
        p, n = positive[open_queries], negative[open_queries]
        upper = p @ np.maximum(x, from_top).T + n @ np.minimum(x, from_bottom).T
        lower = p @ np.where(x >= from_top, x, lowest).T + n @ np.where(x <= from_bottom, x, highest).T
        own = query_ids[open_queries][:, None] == vec_ids[None, :]
        upper[own] = lower[own] = -np.inf
        kth = np.partition(lower, max(0, len(x) - k), axis=1)[:, max(0, len(x) - k)]
        reaching = (upper >= kth[:, None]) & ~own
        stop = (reaching.sum(axis=1) <= 8 * k) | (depth == DEPTHS[-1])
        for i in np.flatnonzero(stop):
            hits = np.flatnonzero(reaching[i])
            scores = (x[hits] @ q[open_queries[i]]).astype(np.int64)
            best = first_k(scores, vec_ids[hits], k)
            done.append((int(open_queries[i]), hits[best], scores[best], depth))
        open_queries = open_queries[~stop]
        if not len(open_queries):
            break
    return done
