"""Saving and loading fitted Spark ML pipelines, and reading the trees they store."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession


def save_model(model: PipelineModel, path: str) -> None:
    """Save a fitted pipeline, overwriting an earlier save at ``path``."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def stage_path(pipeline_path: str, model: PipelineModel, index: int) -> str:
    """Folder of stage ``index`` inside a saved pipeline (``stages/<index>_<uid>``)."""
    stages = model.stages
    width = len(str(len(stages)))
    return f"{pipeline_path.rstrip('/')}/stages/{index:0{width}d}_{stages[index].uid}"


def saved_tree_nodes(spark: SparkSession, ensemble_path: str) -> DataFrame:
    """Raw node records (``treeID``, ``nodeData``) of a saved tree ensemble."""
    return spark.read.parquet(f"{ensemble_path}/data")


def write_tree_nodes(nodes: DataFrame, ensemble_path: str) -> None:
    """Replace the node records of a saved tree ensemble."""
    nodes.coalesce(1).write.mode("overwrite").parquet(f"{ensemble_path}/data")


def saved_tree_weights(spark: SparkSession, ensemble_path: str) -> DataFrame:
    """Per-tree weights of a saved tree ensemble: ``tree_id``, ``tree_weight``."""
    meta = spark.read.parquet(f"{ensemble_path}/treesMetadata")
    return meta.selectExpr("cast(_1 as int) as tree_id", "cast(_3 as double) as tree_weight")
