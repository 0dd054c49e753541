"""Scoring with ensembles restored from their text dumps.

A restored tree is a struct of arrays, one entry per node, so that all trees of
a model fit into one row. Following a tree is a fold over its depth: each step
looks up the node's feature in the row's word counts and moves to a child.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOTES = "rf"


def restored_trees(nodes: DataFrame) -> DataFrame:
    """One row per dump: ``dump_id, model_kind, depth`` and ``trees``, from the node rows of complete dumps.

    Nodes are numbered in pre-order, so a split's left child is the next node.
    """
    tree = ["dump_id", "model_kind", "tree_id"]
    rights = nodes.where("side = 'right'").select(*tree, F.col("parent_id").alias("node_id"), F.col("node_id").alias("right"))
    node = F.struct("node_id", "feature_index", "threshold", "right", "prediction")
    trees = nodes.join(rights, [*tree, "node_id"], "left").groupBy(*tree).agg(
        F.array_sort(F.collect_list(node)).alias("nodes"),
        F.first("tree_weight").alias("weight"),
        F.max("depth").alias("depth"),
    )
    return trees.groupBy("dump_id", "model_kind").agg(
        F.max("depth").alias("depth"), F.collect_list(F.struct("weight", "nodes")).alias("trees")
    )


def restored_prediction(trees: Column, depth: Column, kind: Column, counts: Column) -> Column:
    """The class, 0.0 or 1.0, that restored ``trees`` give to word ``counts`` (a map from feature index to count).

    A forest needs more than half of its trees' votes, a boosted model a
    positive weighted sum of leaf values.
    """

    def leaf(tree: Column) -> Column:
        def step(at: Column, _: Column) -> Column:
            node = tree.nodes[at]
            count = F.coalesce(F.try_element_at(counts, node.feature_index), F.lit(0.0))
            return F.when(node.feature_index.isNull(), at).when(count <= node.threshold, at + 1).otherwise(node.right)

        return tree.nodes[F.aggregate(F.sequence(F.lit(0), depth), F.lit(0), step)].prediction

    votes = F.size(F.filter(trees, lambda tree: leaf(tree) == 1)) * 2 > F.size(trees)
    total = F.aggregate(trees, F.lit(0.0), lambda sum_, tree: sum_ + tree.weight * leaf(tree))
    return F.when(kind == VOTES, votes).otherwise(total > 0).cast("double")
