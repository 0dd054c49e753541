"""Forest and boosted models: exact one-split checks, the node table, scoring laws and round trips."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.sql import functions as F

from shelfwise.operators import models as ML
from shelfwise.operators.features import feature_model, model_terms
from shelfwise.plans import store, stumps, text, training
from shelfwise.plans.common import clean_table
from shelfwise.plans.text import feature_stages


def presence_rows(spark, data_dir):
    terms = feature_stages(spark, data_dir).stages[-1].vocabulary
    model = feature_model("book_title", terms, binary=True)
    return model.transform(clean_table(spark, data_dir)).select("should_read", "features")


def test_forest_stump_matches_spark(spark, sf01):
    best = stumps.rf_stump_split(spark, sf01).collect()[0]
    rf = RandomForestClassifier(labelCol="should_read", numTrees=1, maxDepth=1, bootstrap=False,
                                featureSubsetStrategy="all", seed=1)
    tree = rf.fit(presence_rows(spark, sf01)).trees[0]
    assert f"feature {best.term_index} <= 0.5" in tree.toDebugString


def test_boosted_stumps_match_spark(spark, sf01):
    pair = {r.tree_id: r for r in stumps.gbt_stump_pair(spark, sf01).collect()}
    gbt = GBTClassifier(labelCol="should_read", maxIter=2, maxDepth=1, stepSize=0.1, seed=1)
    model = gbt.fit(presence_rows(spark, sf01))
    for tree_id, tree in enumerate(model.trees):
        text = tree.toDebugString
        assert f"feature {pair[tree_id].term_index} <= 0.5" in text
        leaves = [float(line.split(":")[1]) for line in text.splitlines() if "Predict" in line]
        assert leaves[0] == pytest.approx(pair[tree_id].value_without, abs=1e-9)
        assert leaves[1] == pytest.approx(pair[tree_id].value_with, abs=1e-9)
    assert list(model.treeWeights) == [1.0, 0.1]


def _walk(nodes, features):
    at = nodes[0]
    while not at.is_leaf:
        at = nodes[at.left_id] if features[at.feature_index] <= at.threshold else nodes[at.right_id]
    return at.prediction


@pytest.mark.parametrize("kind", [training.FOREST, training.BOOSTED])
def test_node_table_structure_and_walk(spark, sf001, kind):
    train = training.rf_train if kind == training.FOREST else training.gbt_train
    table = train(spark, sf001).collect()
    model = training.saved_model(spark, sf001, kind)
    vocab = model.stages[-2].vocabulary
    trees = {}
    for r in table:
        trees.setdefault(r.tree_id, {})[r.node_id] = r
    assert sorted(trees) == list(range(5))
    for nodes in trees.values():
        leaves = sum(n.is_leaf for n in nodes.values())
        assert leaves == len(nodes) - leaves + 1
        children = [c for n in nodes.values() if not n.is_leaf for c in (n.left_id, n.right_id)]
        assert sorted(children) == sorted(i for i in nodes if i != 0)
        for n in nodes.values():
            if n.is_leaf:
                assert n.feature_index is None and n.left_id is None and n.threshold is None
            else:
                assert n.term == vocab[n.feature_index]
    weights = {r.tree_id: r.tree_weight for r in table}
    if kind == training.FOREST:
        assert set(weights.values()) == {1.0}
    else:
        assert weights[0] == 1.0 and all(weights[i] == 0.1 for i in range(1, 5))
    rows = model.transform(clean_table(spark, sf001, "test_ratings")).select("features").limit(200).collect()
    fitted = ML.classifier_of(model).trees
    for r in rows:
        dense = r.features.toArray()
        for tree_id, nodes in trees.items():
            assert _walk(nodes, dense) == pytest.approx(fitted[tree_id].predict(r.features))


def test_tree_summaries(spark, sf001):
    for job, depth, weights in ((training.rf_fit, 5, None), (training.gbt_fit, 3, 0.1)):
        rows = job(spark, sf001).collect()
        assert sorted(r.tree_id for r in rows) == list(range(5))
        for r in rows:
            assert r.num_leaves == (r.num_nodes + 1) // 2 and r.depth <= depth
            if weights is not None and r.tree_id > 0:
                assert r.tree_weight == weights


def test_scores_follow_the_model_formulas(spark, sf001):
    for r in training.gbt_score(spark, sf001).collect():
        assert r.p1 == pytest.approx(1 / (1 + math.exp(-2 * r.margin)))
        assert r.prediction == (1.0 if r.margin > 0 else 0.0)
    for r in training.rf_score(spark, sf001).collect():
        assert 0.0 <= r.p1 <= 1.0
        assert r.prediction == (1.0 if r.p1 > 0.5 else 0.0)


@pytest.mark.parametrize("job", [training.rf_model_roundtrip, training.gbt_model_roundtrip])
def test_round_trip_scores_identically(spark, sf001, job):
    rows = job(spark, sf001).collect()
    assert rows
    assert all(r.p1_before == r.p1_after and r.prediction_before == r.prediction_after for r in rows)


@pytest.mark.parametrize("job", [training.rf_predict, training.gbt_predict])
def test_predictions_keep_every_request(spark, sf001, job):
    out = job(spark, sf001)
    requests = spark.read.parquet(f"{sf001}/title_requests.parquet")
    assert out.count() == requests.count()
    assert out.filter(F.col("book_title").isNull() & F.col("prediction").isNotNull()).count() == 0
    assert out.filter(F.col("book_title").isNotNull() & F.col("prediction").isNull()).count() == 0
    per_title = out.filter(F.col("book_title").isNotNull()).groupBy("book_title").agg(F.countDistinct("prediction").alias("n"))
    assert per_title.filter(F.col("n") > 1).count() == 0
    bad = out.filter((F.col("prediction") == 1) & (F.col("label_name") != "Should Read"))
    assert bad.count() == 0


def test_evaluations_add_up(spark, sf001):
    n = clean_table(spark, sf001, "test_ratings").count()
    pos = clean_table(spark, sf001, "test_ratings").filter("should_read = 1").count()
    for r in training.model_comparison(spark, sf001).collect():
        assert r.tn + r.fp + r.fn + r.tp == n and r.tp + r.fn == pos
    h = training.holdout_boosted_metrics(spark, sf001).collect()[0]
    assert h.tn + h.fp + h.fn + h.tp == h.test_rows


def test_split_terms_agree_with_nodes(spark, sf001):
    nodes = training.rf_train(spark, sf001)
    splits = nodes.filter(~F.col("is_leaf")).count()
    terms = training.tree_split_terms(spark, sf001).collect()
    assert sum(r.splits for r in terms) == splits
    assert all(r.splits >= r.trees and r.trees <= 5 for r in terms)


def test_calibration_bands_cover_every_test_row(spark, sf001):
    rows = training.calibration_bands(spark, sf001).collect()
    n = clean_table(spark, sf001, "test_ratings").count()
    for model in ("rf", "gbt"):
        mine = [r for r in rows if r.model == model]
        assert sum(r.rows for r in mine) == n
        for r in mine:
            assert 0 <= r.band < 10 and r.p1_from <= r.mean_p1 <= r.p1_to
            assert r.positive_share == r.positives / r.rows


def test_impurity_comparison_rows_add_up(spark, sf001):
    rows = {r.impurity: r for r in training.impurity_comparison(spark, sf001).collect()}
    n = clean_table(spark, sf001, "test_ratings").count()
    assert set(rows) == {"gini", "entropy"}
    assert all(r.tn + r.fp + r.fn + r.tp == n for r in rows.values())
    assert len({r.tp + r.fn for r in rows.values()}) == 1
    assert rows["gini"].tp == training.rf_evaluate(spark, sf001).collect()[0].tp


def test_held_out_comparison_matches_single_model_jobs(spark, sf001):
    rows = {r.model: r for r in training.held_out_model_comparison(spark, sf001).collect()}
    boosted = training.holdout_boosted_metrics(spark, sf001).collect()[0]
    assert rows["gbt"].tp + rows["gbt"].fn + rows["gbt"].tn + rows["gbt"].fp == boosted.test_rows
    assert (rows["gbt"].tn, rows["gbt"].fp, rows["gbt"].fn, rows["gbt"].tp) == (boosted.tn, boosted.fp, boosted.fn, boosted.tp)
    assert rows["rf"].tp + rows["rf"].fn == rows["gbt"].tp + rows["gbt"].fn


def test_saved_trees_keep_the_terms_they_were_trained_on(spark, sf001):
    before = {tuple(r) for r in training.tree_split_terms(spark, sf001).select("term_index", "term").collect()}
    stages = text.feature_stages(spark, sf001)
    reordered = feature_model("book_title", model_terms(stages)[::-1])
    store.put(spark, sf001, text.FEATURE_STAGES, reordered)
    try:
        after = {tuple(r) for r in training.tree_split_terms(spark, sf001).select("term_index", "term").collect()}
    finally:
        store.put(spark, sf001, text.FEATURE_STAGES, stages)
    assert before and after == before


def test_training_takes_settings(spark, odd):
    assert training.rf_train(spark, odd, num_trees=2, max_depth=2).select("tree_id").distinct().count() == 2
    assert training.gbt_train(spark, odd, max_iter=3, max_depth=1).select("tree_id").distinct().count() == 3
