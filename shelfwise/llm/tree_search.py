"""Approximate nearest neighbours over a hierarchical k-means tree, searched best bin first."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.shipping import ship_by_value
from shelfwise.llm import vectors as blocks
from shelfwise.llm.tables import saved
from shelfwise.llm.vectors import best_in_cells, first_k, packed_vector, unpacked

BRANCHES = 4
# Vectors a leaf should hold, and how many leaves there are at least and at most.
LEAF_VECTORS = 4096
LEAVES = (16, 4096)
_QUERIES_AT_ONCE = 256


@dataclass
class Node:
    """A cluster: its centre, and its children or the number of its leaf."""

    centre: np.ndarray
    children: list[Node] = field(default_factory=list)
    leaf: int = -1


def fit_tree(sample: np.ndarray, leaves: int, seed: int = 3) -> Node:
    """Split the fullest cluster by k-means again and again until there are ``leaves``."""
    rng = np.random.default_rng(seed)
    root = Node(sample.mean(axis=0) if len(sample) else np.zeros(0))
    heap = [(-len(sample), 0, root, sample)]
    made, count = 1, 1
    while count + BRANCHES - 1 <= leaves and -heap[0][0] > BRANCHES:
        _, _, node, rows = heapq.heappop(heap)
        centres = rows[rng.choice(len(rows), BRANCHES, replace=False)]
        for _ in range(12):
            nearest = ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)
            centres = np.array(
                [rows[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(BRANCHES)]
            )
        for c in range(BRANCHES):
            child = Node(centres[c])
            node.children.append(child)
            # A cluster of one repeated vector can't be split further.
            part = rows[nearest == c]
            size = len(part) if len(part) and (part != part[0]).any() else 0
            heapq.heappush(heap, (-size, made, child, part))
            made += 1
        count += BRANCHES - 1
    for number, (_, _, node, _) in enumerate(sorted(heap, key=lambda entry: entry[1])):
        node.leaf = number
    return root


def leaf_of(root: Node, rows: np.ndarray) -> np.ndarray:
    """The leaf each row falls into, taking the nearest centre at every level."""
    leaves = np.empty(len(rows), np.int64)
    stack = [(root, np.arange(len(rows)))]
    while stack:
        node, which = stack.pop()
        if node.children:
            centres = np.array([child.centre for child in node.children])
            nearest = ((centres**2).sum(axis=1) - 2 * rows[which] @ centres.T).argmin(axis=1)
            stack += [(child, which[nearest == c]) for c, child in enumerate(node.children)]
        else:
            leaves[which] = node.leaf
    return leaves


def best_bins_first(root: Node, query: np.ndarray, visits: int) -> list[int]:
    """The first ``visits`` leaves, always opening the cluster whose centre has the largest inner product."""
    queue = [(0.0, 0, root)]
    order: list[int] = []
    pushed = 1
    while queue and len(order) < visits:
        node = heapq.heappop(queue)[2]
        if not node.children:
            order.append(node.leaf)
        for child in node.children:
            heapq.heappush(queue, (-float(child.centre @ query), pushed, child))
            pushed += 1
    return order


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 20,
    recall: float = 0.97,
    sample_rows: int = 20_000,
    calibration_queries: int = 200,
) -> DataFrame:
    """Each query's ``k`` nearest found among all other vectors, by largest inner product.

    ``embeddings`` has ``vec_id`` and ``embedding``. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score`` (double, on the original vectors);
    ties go to the smaller ``vec_id``. Vectors that are null, zero, empty or
    hold null or non-finite components take no part, nor do rows without
    ``vec_id``; a query doesn't find rows with its own id. All vectors must be
    of one length.

    The tree is fitted on up to ``sample_rows`` vectors chosen by hash; every
    vector is then put into its leaf. How many leaves a query visits is
    calibrated: up to ``calibration_queries`` queries are compared with all
    vectors, and visits widen until ``recall`` of their true neighbours lie in
    visited leaves. Queries with fewer than ``k`` vectors in those leaves find
    fewer only if the whole table has fewer.
    """
    for module in (__name__, blocks.__name__):
        ship_by_value(module)
    rows = saved(
        embeddings.where("vec_id is not null")
        .select("vec_id", packed_vector("embedding", drop_zero=True).alias("vector"), is_query.alias("is_query"))
        .where("vector is not null")
    )
    total = rows.count()
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(sample_rows).toPandas()["vector"]
    wanted = min(max(total // LEAF_VECTORS, LEAVES[0]), LEAVES[1])
    root = fit_tree(unpacked(sample) if len(sample) else np.zeros((0, 1)), wanted)

    @F.pandas_udf("long")
    def leaf(vectors: pd.Series) -> pd.Series:
        return pd.Series(leaf_of(root, unpacked(vectors)) if len(vectors) else [], dtype="int64")

    placed = saved(rows.withColumn("leaf", leaf("vector")))
    queries = (
        rows.where("is_query")
        .select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
        .dropDuplicates(["query_id"])
    )
    # At least k + 1 vectors must lie in reach, however small the leaves.
    sizes = [row["count"] for row in placed.groupBy("leaf").count().orderBy("count").collect()]
    enough = int(np.searchsorted(np.cumsum(sizes), min(total, k + 1))) + 1
    empty = wanted - len(sizes)
    trial = queries.orderBy(F.xxhash64("query_id"), "query_id").limit(calibration_queries).toPandas()
    visits = max(enough + max(empty, 0), _visits_for(placed, trial, root, k, recall))

    def visited(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            orders = [best_bins_first(root, q, visits) for q in unpacked(batch["query"])] if len(batch) else []
            yield batch.assign(leaf=orders).explode("leaf").astype({"leaf": "int64"})

    asked = saved(queries.mapInPandas(visited, "query_id long, query binary, leaf long"))

    def search(q: np.ndarray, x: np.ndarray, query_ids: np.ndarray, vec_ids: np.ndarray) -> tuple:
        return best_inner_products(q, x, query_ids, vec_ids, k)

    return best_in_cells(asked, placed.select("leaf", "vec_id", "vector"), k, search, "double")


def best_inner_products(
    q: np.ndarray, x: np.ndarray, query_ids: np.ndarray, vec_ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query positions, row positions and scores of each query's best ``k`` rows, leaving out its own id.

    Matrix products round differently from block to block, so they only choose
    the candidates; scores are summed again in one order, and equal vectors tie.
    """
    slack = 1e-12 * np.abs(x).max() * np.abs(q).max() * x.shape[1]
    which, hits, found = [], [], []
    for at in range(0, len(q), _QUERIES_AT_ONCE):
        part = q[at : at + _QUERIES_AT_ONCE]
        rough = part @ x.T
        rough[query_ids[at : at + len(part), None] == vec_ids[None, :]] = -np.inf
        kth = np.partition(rough, max(0, len(x) - k), axis=1)[:, max(0, len(x) - k)]
        for i in range(len(part)):
            near = np.flatnonzero((rough[i] >= kth[i] - slack) & (rough[i] > -np.inf))
            scores = (x[near] * part[i]).sum(axis=1)
            best = first_k(scores, vec_ids[near], k)
            which.append(np.full(len(best), at + i))
            hits.append(near[best])
            found.append(scores[best])
    return np.concatenate(which), np.concatenate(hits), np.concatenate(found)


def _visits_for(placed: DataFrame, trial: pd.DataFrame, root: Node, k: int, recall: float) -> int:
    """Leaves to visit so that ``recall`` of the trial queries' true neighbours are met."""
    if trial.empty:
        return 1
    q, query_ids = unpacked(trial["query"]), trial["query_id"].to_numpy()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                which, hits, scores = best_inner_products(
                    q, unpacked(batch["vector"]), query_ids, batch["vec_id"].to_numpy(), k
                )
                leaves = batch["leaf"].to_numpy()[hits]
                yield pd.DataFrame({"query": which, "leaf": leaves, "score": scores})

    near = placed.select("vec_id", "vector", "leaf").mapInPandas(compare, "query int, leaf long, score double")
    true = near.groupBy("query").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("score", "leaf")), asc=False), 1, k).alias("best")
    )
    met: list[int] = []
    for row in true.collect():
        order = {leaf: i for i, leaf in enumerate(best_bins_first(root, q[row["query"]], LEAVES[1] * BRANCHES))}
        met += [order[hit.leaf] + 1 for hit in row.best]
    visits = 1
    while met and np.mean(np.array(met) <= visits) < recall:
        visits += 1
    return visits
