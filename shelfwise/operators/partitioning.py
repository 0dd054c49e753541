"""Data placement: partitioning of cached training rows."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

# Rows of a training partition; small inputs are spread thinner, over up to SPREAD partitions.
ROWS_PER_PARTITION = 100_000
SPREAD = 8
# Fewest rows worth a task of their own in a training pass.
MIN_ROWS_PER_TASK = 1_000


def training_partitions(rows: int) -> int:
    """How many partitions ``rows`` training rows get, whatever the cluster."""
    return max(1, rows // ROWS_PER_PARTITION, min(SPREAD, rows // MIN_ROWS_PER_TASK))


def cached_for_training(df: DataFrame) -> DataFrame:
    """``df`` cached in partitions sized by its row count alone.

    Tree training makes many passes over its cached rows, one task per
    partition, and each task hands on its sums per node and word after each
    pass. A table stored as one file would train on one core, and very small
    partitions are mostly scheduling. The row count comes from materializing the
    cache, so the rows are computed once; they are repartitioned (from the cache)
    only when the count calls for it.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    target = training_partitions(cached.count())
    if cached.rdd.getNumPartitions() == target:
        return cached
    spread = cached.repartition(target).persist(StorageLevel.MEMORY_AND_DISK)
    spread.count()
    cached.unpersist()
    return spread
