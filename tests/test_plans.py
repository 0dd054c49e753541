"""Shapes of the physical plans and of the saved-model layout the node table reads."""

from __future__ import annotations

import pytest

from shelfwise.plans import corpus, evaluation, text, training
from shelfwise.plans import store
from shelfwise.sources.models import stage_path


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def test_clean_corpus_scans_once_and_prunes(spark, sf01):
    plan = physical(corpus.union_label_classes(spark, sf01).limit(1))
    assert plan.count("FileScan parquet") == 2
    plan = physical(text.fit_vocabulary(spark, sf01))
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<book_title:string,book_author:string,book_rating:string,should_read:string>" in plan
    assert "IsNotNull(book_title)" in plan


@pytest.mark.parametrize("job", [training.rf_score, training.gbt_score, training.rf_predict, text.count_vectorize])
def test_scoring_has_no_shuffle(spark, sf01, job):
    plan = physical(job(spark, sf01))
    assert "Exchange" not in plan


@pytest.mark.parametrize("job", [
    corpus.clean_corpus, text.fit_vocabulary, text.class_term_counts, training.rf_evaluate,
    training.model_comparison, evaluation.classification_report, corpus.test_train_overlap,
])
def test_no_python_in_the_plan(spark, sf01, job):
    plan = physical(job(spark, sf01))
    assert not any(node in plan for node in PYTHON_NODES)


def test_vocabulary_aggregates_before_its_shuffle(spark, sf01):
    plan = physical(text.fit_vocabulary(spark, sf01))
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_saved_ensemble_layout(spark, sf001):
    for kind in (training.FOREST, training.BOOSTED):
        model = training.saved_model(spark, sf001, kind)
        folder = stage_path(store.saved_path(spark, sf001, kind), model, len(model.stages) - 1)
        data = spark.read.parquet(f"{folder}/data")
        node = data.schema["nodeData"].dataType
        assert {"treeID", "nodeData"} <= set(data.columns)
        assert {"id", "prediction", "leftChild", "rightChild", "split"} <= set(node.fieldNames())
        assert {"featureIndex", "leftCategoriesOrThreshold", "numCategories"} <= set(node["split"].dataType.fieldNames())
        meta = spark.read.parquet(f"{folder}/treesMetadata")
        assert {"_1", "_3"} <= set(meta.columns)
