"""Nearest neighbours in blocks: every query against the vectors of its cells, then the best of all cells."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.tables import saved

# Rows of one block of vectors and of queries.
VECTOR_BLOCK = 8192
QUERY_BLOCK = 4096

# (queries, vectors, ids of queries, ids of vectors) -> (query index, vector index, score) of each query's best.
CellSearch = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def packed_vector(
    embedding: str, convert: Callable[[np.ndarray], np.ndarray] | None = None, drop_zero: bool = False
) -> Column:
    """The array column as packed doubles.

    Null if it is null, empty or holds a null or non-finite component, and with
    ``drop_zero`` also if every component is zero.
    """

    @F.pandas_udf("binary")
    def pack(vectors: pd.Series) -> pd.Series:
        packed = []
        for vector in vectors:
            x = None if vector is None else np.asarray(vector, np.float64)
            if x is None or not len(x) or not np.isfinite(x).all() or (drop_zero and not x.any()):
                packed.append(None)
            else:
                packed.append((convert(x) if convert else x).tobytes())
        return pd.Series(packed)

    return pack(F.col(embedding).cast("array<double>"))


def unpacked(vectors: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)


def best_in_cells(queries: DataFrame, vectors: DataFrame, k: int, search: CellSearch, score: str) -> DataFrame:
    """Each query's ``k`` best vectors among the leaves it visits.

    ``queries`` has ``leaf``, ``query_id``, ``query``; ``vectors`` has ``leaf``,
    ``vec_id``, ``vector`` (packed doubles). A leaf with many vectors or queries
    is split into blocks and every pair of blocks is a task of its own, so no
    task depends on how full a leaf is. Returns ``query_id``, ``rank``,
    ``vec_id``, ``score``; ties go to the smaller ``vec_id``.
    """

    def parts(rows: DataFrame, block: int, name: str) -> DataFrame:
        return rows.groupBy("leaf").agg(F.ceil(F.count("*") / block).cast("int").alias(name))

    # One row per leaf.
    split = saved(parts(vectors, VECTOR_BLOCK, "vector_parts").join(parts(queries, QUERY_BLOCK, "query_parts"), "leaf"))

    def dealt(rows: DataFrame, own: str, other: str, key: str) -> DataFrame:
        return (
            rows.join(F.broadcast(split), "leaf")
            .withColumn(own, F.pmod(F.xxhash64(key), own).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
            .withColumn("cell", F.struct("leaf", "vector_parts", "query_parts"))
            .drop("leaf", "vector_parts", "query_parts")
            .groupBy("cell")
        )

    def run(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        query_ids, vec_ids = asked["query_id"].to_numpy(), held["vec_id"].to_numpy()
        q, v, found = search(unpacked(asked["query"]), unpacked(held["vector"]), query_ids, vec_ids)
        return pd.DataFrame({"query_id": query_ids[q], "vec_id": vec_ids[v], "score": found})

    found = (
        dealt(queries, "query_parts", "vector_parts", "query_id")
        .cogroup(dealt(vectors, "vector_parts", "query_parts", "vec_id"))
        .applyInPandas(run, f"query_id long, vec_id long, score {score}")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def first_k(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, best first, ties to smaller ids."""
    return np.lexsort((ids, -scores))[:k]
