"""Tree ensembles on word counts: fitting, scoring and the fitted trees as a table.

Features and classifier are kept together as one ``PipelineModel`` so a saved
model always scores with the vocabulary it was trained on. Scoring is a
per-row map over the input (no shuffle).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import LABEL, TITLE
from shelfwise.operators.features import FEATURES, WORDS, model_terms
from shelfwise.operators.trees import NEGATIVES, POSITIVES, distinct_rows, fit_classifiers
from shelfwise.sources.models import saved_tree_nodes, saved_tree_weights, stage_path

DEFAULT_SEED = 42


def forest(num_trees: int = 5, max_depth: int = 5, impurity: str = "gini", seed: int = DEFAULT_SEED,
           bootstrap: bool = True, feature_subset: str = "auto", label: str = LABEL,
           features: str = FEATURES) -> RandomForestClassifier:
    """A random forest classifier with the given settings and a fixed seed."""
    return RandomForestClassifier(
        labelCol=label, featuresCol=features, numTrees=num_trees, maxDepth=max_depth, impurity=impurity,
        seed=seed, bootstrap=bootstrap, featureSubsetStrategy=feature_subset,
    )


def boosted(max_iter: int = 5, max_depth: int = 3, step_size: float = 0.1, seed: int = DEFAULT_SEED,
            label: str = LABEL, features: str = FEATURES) -> GBTClassifier:
    """Gradient-boosted trees with logistic loss, the given settings and a fixed seed."""
    return GBTClassifier(
        labelCol=label, featuresCol=features, maxIter=max_iter, maxDepth=max_depth, stepSize=step_size,
        seed=seed, lossType="logistic",
    )


def training_rows(feature_stages: PipelineModel, rows: DataFrame, label: str = LABEL, features: str = FEATURES) -> DataFrame:
    """What trees learn from: each distinct set of word counts once, with how many rows of either label have it.

    Titles repeat heavily (one book can hold a tenth of all rows), so they are
    merged before their words are counted. The map-side partial aggregation
    merges a hot title within each task before the shuffle.
    """
    given = WORDS if WORDS in rows.columns else TITLE
    distinct = rows.groupBy(given).agg(
        F.count_if(F.col(label) == 0).alias(NEGATIVES), F.count_if(F.col(label) == 1).alias(POSITIVES)
    )
    return distinct_rows(feature_stages.transform(distinct), features)


def fit(feature_stages: PipelineModel, estimator, rows: DataFrame) -> PipelineModel:
    """Fit ``estimator`` on the featurized ``rows``; returns features and classifier as one model."""
    return fit_all(feature_stages, [estimator], rows)[0]


def fit_all(feature_stages: PipelineModel, estimators: list, rows: DataFrame) -> list[PipelineModel]:
    """Fit each of ``estimators`` on the same featurized ``rows``, which are prepared and read for all of them together.

    Every row counts, though equal ones are merged: they weigh as many in
    boosted trees, and in a forest's bootstrap each copy is drawn on its own.
    The estimators name the same label and features columns.
    """
    terms = len(model_terms(feature_stages))
    if not terms:
        raise ValueError("the vocabulary is empty: no term reaches the minimum row count")
    merged = training_rows(feature_stages, rows, estimators[0].getLabelCol(), estimators[0].getFeaturesCol())
    return [PipelineModel([*feature_stages.stages, c]) for c in fit_classifiers(estimators, merged, terms)]


def classifier_of(model: PipelineModel):
    return model.stages[-1]


def p1(probability: str = "probability") -> Column:
    """Probability of class 1."""
    return vector_to_array(F.col(probability))[1]


def margin(raw: str = "rawPrediction") -> Column:
    """The boosted model's weighted leaf sum F (the class-1 entry of the raw score)."""
    return vector_to_array(F.col(raw))[1]


def renamed_classifier(model: PipelineModel, suffix: str):
    """The classifier of ``model`` writing ``prediction<suffix>``, ``probability<suffix>``, ``rawPrediction<suffix>``."""
    clf = classifier_of(model).copy()
    return (
        clf.setPredictionCol(f"prediction{suffix}")
        .setProbabilityCol(f"probability{suffix}")
        .setRawPredictionCol(f"rawPrediction{suffix}")
    )


def tree_nodes(spark: SparkSession, model_path: str, model: PipelineModel, vocab: DataFrame | None = None) -> DataFrame:
    """Every node of every tree of a saved model, read from the saved ensemble data.

    Columns: ``tree_id, node_id, is_leaf, feature_index, term, threshold,
    left_id, right_id, prediction, tree_weight``; split and child columns are
    null on leaves. ``vocab`` (``term_index, term``, bounded by the vocabulary
    size) names the split features; it is broadcast.
    """
    ensemble = stage_path(model_path, model, len(model.stages) - 1)
    raw = saved_tree_nodes(spark, ensemble).select(F.col("treeID").cast("int").alias("tree_id"), "nodeData.*")
    leaf = F.col("leftChild") < 0
    nodes = raw.select(
        "tree_id",
        F.col("id").cast("int").alias("node_id"),
        leaf.alias("is_leaf"),
        F.when(~leaf, F.col("split.featureIndex")).cast("int").alias("feature_index"),
        F.when(~leaf, F.col("split.leftCategoriesOrThreshold")[0]).cast("double").alias("threshold"),
        F.when(~leaf, F.col("leftChild")).cast("int").alias("left_id"),
        F.when(~leaf, F.col("rightChild")).cast("int").alias("right_id"),
        F.col("prediction").cast("double").alias("prediction"),
    )
    nodes = nodes.join(F.broadcast(saved_tree_weights(spark, ensemble)), "tree_id", "left")
    if vocab is not None:
        names = F.broadcast(vocab.select(F.col("term_index").alias("feature_index"), "term"))
        nodes = nodes.join(names, "feature_index", "left")
    else:
        nodes = nodes.withColumn("term", F.lit(None).cast("string"))
    return nodes.select(
        "tree_id", "node_id", "is_leaf", "feature_index", "term", "threshold", "left_id", "right_id",
        "prediction", "tree_weight",
    )


def tree_depths(model: PipelineModel) -> list[tuple[int, int]]:
    """``(tree_id, depth)`` of each fitted tree, read from the model held by the driver."""
    return [(i, int(t.depth)) for i, t in enumerate(classifier_of(model).trees)]
