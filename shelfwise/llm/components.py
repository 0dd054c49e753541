"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (columns ``a``, ``b``) to the smallest node it can reach.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then every node links its smaller
    neighbours and itself to the smallest of them. Edges never grow in number
    and the rounds grow with the logarithm of a component's size. Each round
    is written to the shared folder, which also lets the planner split a hub
    node's edges over several join tasks. Nodes can be of any orderable type.
    Self-links and repeated edges are allowed; no edges give no rows.
    Returns ``node``, ``component``, one row per node.
    """
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    links = saved(_downward(edges))
    state = _fingerprint(links)
    while True:
        links = saved(_small_star(saved(_large_star(links))))
        after = _fingerprint(links)
        if after == state:
            break
        state = after
    return nodes.join(links.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def _downward(edges: DataFrame) -> DataFrame:
    """Each link once, from its larger node ``a`` to its smaller node ``b``."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    mixed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(mixed), F.sum(mixed.cast("decimal(20,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    least = saved(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")))
    return _downward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    least = saved(links.groupBy("a").agg(F.min("b").alias("m")))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _downward(moved.union(least))
