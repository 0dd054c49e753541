"""Jobs over text dumps of fitted ensembles: validation, node tables, summaries, paths, drawings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import treedump as T
from shelfwise.plans.common import output_dir
from shelfwise.sources.tables import read_table


def _dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.distinct_dumps(read_table(spark, data_dir, "tree_dumps"))


def tree_dump_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct dump's status ('null', 'complete', 'cut_off'), declared and found trees."""
    return T.dump_status(_dumps(spark, data_dir))


def _nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.dump_nodes(_dumps(spark, data_dir))


def tree_dump_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per node of every complete dump; null and cut-off dumps are quarantined with a reason."""
    dumps = _dumps(spark, data_dir)
    rejected = T.dump_status(dumps).filter(F.col("status") != "complete").withColumnRenamed("status", "reason")
    rejected.join(dumps, "dump_id").write.mode("overwrite").parquet(output_dir(spark, data_dir, "dump_quarantine"))
    return T.dump_nodes(dumps).select(
        "dump_id", "tree_id", "node_id", "parent_id", "side", "depth", "is_leaf", "feature_index", "threshold",
        "prediction", "tree_weight",
    )


def tree_dump_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, depth and weight of every tree of every complete dump."""
    return T.tree_summary(_nodes(spark, data_dir)).select(
        "dump_id", "model_kind", "tree_id", "num_nodes", "num_leaves", "depth", "tree_weight"
    )


def tree_dump_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every root-to-leaf rule of the complete dumps, conditions joined by ' AND '."""
    leaves = _nodes(spark, data_dir).filter(F.col("is_leaf"))
    return leaves.select("dump_id", "tree_id", F.col("node_id").alias("leaf_id"), "depth", "path", "prediction")


def tree_dump_feature_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split counts and tree counts per feature index in each complete dump."""
    return T.feature_use(_nodes(spark, data_dir))


def tree_drawing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested record of each dumped tree, as JSON, for the tree drawings."""
    return T.drawing_records(_nodes(spark, data_dir))
