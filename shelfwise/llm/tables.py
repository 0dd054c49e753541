"""Intermediate tables in the shared folder, and stable choices of rows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import work_dir


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage at a point that survives lost executors, and keeps what
    several later steps read from being computed for each of them.
    """
    path = work_dir(df.sparkSession, "llm", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(df: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others inside one struct, ``others``, where no name of theirs can clash."""
    others = [F.col(f"`{c}`") for c in df.columns if c not in used]
    return df.select(*used, F.struct(*(others or [F.lit(0).alias("none")])).alias("others"))


def put_back(df: DataFrame, columns: list[str], used: tuple[str, ...], added: tuple[str, ...] = ()) -> DataFrame:
    """The original ``columns``, of which ``used`` were not set aside, and then the ``added`` ones, which replace theirs."""
    kept = [F.col(c) if c in used else F.col("others").getField(c).alias(c) for c in columns if c not in added]
    return df.select(*kept, *added)


def crc32_remainder(key: Column, divisor: int) -> Column:
    """CRC-32 of ``key`` as text, modulo ``divisor``; null for a null key."""
    return F.crc32(key.cast("string").cast("binary")) % divisor


def labelled_sample(labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Up to ``per_class`` keys of each value of ``label`` (0 or 1), by hash order.

    Returns ``doc_id``, ``label`` and ``weight``, the number of labelled keys of
    its class that each chosen one stands for; weighted, the sample has the
    class shares of the whole table. A key labelled twice counts once, as 1 if
    any row says so. The result has at most ``2 * per_class`` rows and so is
    small enough to broadcast.
    """
    votes = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    sizes = dict(votes.groupBy("label").count().collect())
    chosen = [
        votes.where(F.col("label") == value)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(per_class)
        .withColumn("weight", F.lit(max(1.0, sizes.get(value, 0) / per_class)))
        for value in (0, 1)
    ]
    return chosen[0].unionByName(chosen[1])
