"""Trees grown on sparse word counts: the same as Spark ML's, whatever the partitioning and however rows repeat."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import models as ML
from shelfwise.operators import trees as T
from shelfwise.operators.features import feature_model
from shelfwise.operators.trees import Bootstrap, fit_classifier, grow_forest

TERMS = ["red", "blue", "sea", "sun", "old", "new"]


@pytest.fixture(scope="module")
def rows(spark):
    """Titles made up for the test: words drawn by hash, with a label that leans on them, and one very common title."""
    n = F.col("id")
    words = F.array(*[F.when(F.pmod(F.xxhash64(n % 300, F.lit(t)), F.lit(3 + i)) == 0, t) for i, t in enumerate(TERMS)])
    drawn = F.concat_ws(" ", words, F.when(n % 7 == 0, "red red"))
    label = (F.pmod(F.xxhash64(n), F.lit(10)) < F.when(drawn.contains("sea"), 8).when(drawn.contains("old"), 5).otherwise(2))
    table = spark.range(3000).select(
        F.when(n % 10 == 3, "sun and sea").otherwise(drawn).alias("book_title"), label.cast("double").alias("should_read")
    )
    return table.cache()


def trees(model):
    return [re.sub(r"uid=\w+", "", tree.toDebugString) for tree in ML.classifier_of(model).trees]


@pytest.mark.parametrize("impurity", ["gini", "entropy"])
def test_a_tree_on_all_rows_is_the_one_of_spark_ml(rows, impurity):
    stages = feature_model("book_title", TERMS)
    tree = ML.forest(num_trees=1, max_depth=4, impurity=impurity, bootstrap=False, feature_subset="all")
    stock = tree.fit(stages.transform(rows))
    assert trees(ML.fit(stages, tree, rows)) == [re.sub(r"uid=\w+", "", t.toDebugString) for t in stock.trees]


def test_boosted_trees_score_like_those_of_spark_ml(rows):
    stages = feature_model("book_title", TERMS)
    boosted = ML.boosted(max_iter=4, max_depth=3)
    features = stages.transform(rows)
    scores = [m.transform(features).select(ML.p1()).toPandas().to_numpy() for m in (
        boosted.fit(features), ML.classifier_of(ML.fit(stages, boosted, rows))
    )]
    assert np.allclose(*scores, atol=1e-9)


def test_a_forest_does_not_depend_on_partitioning(rows):
    stages = feature_model("book_title", TERMS)
    fitted = [trees(ML.fit(stages, ML.forest(), part)) for part in (rows.coalesce(1), rows.repartition(7))]
    assert fitted[0] == fitted[1] and len(set(fitted[0])) > 1


def test_training_keeps_one_row_per_set_of_words(rows):
    merged = ML.training_rows(feature_model("book_title", TERMS), rows)
    found = merged.agg(F.count("*"), F.sum(F.col("negatives") + F.col("positives")), F.max(F.size("indices"))).first()
    assert found[0] < 300 and found[1] == 3000 and found[2] <= len(TERMS)


def test_copies_are_drawn_as_often_as_single_rows():
    keys = np.arange(20_000).astype(np.uint64)
    for copies in (1, 6, 1000):
        drawn = Bootstrap(42).draws(keys, np.full(len(keys), copies), tree=0, label=1)
        assert abs(drawn.mean() - copies) < 5 * (copies / len(keys)) ** 0.5
        assert drawn.var() == pytest.approx(copies, rel=0.06)


def test_a_smaller_forest_is_part_of_a_larger_one(rows):
    stages = feature_model("book_title", TERMS)
    small = ML.forest(num_trees=3, max_depth=2)
    merged = ML.training_rows(stages, rows)
    larger = grow_forest(merged, len(TERMS), [5, 4, 4, 3], "gini", small.getSeed())
    cut = fit_classifier(small, merged, len(TERMS), larger)
    assert [re.sub(r"uid=\w+", "", t.toDebugString) for t in cut.trees] == trees(ML.fit(stages, small, rows))


def test_models_grown_in_the_same_passes_are_those_grown_apart(rows, monkeypatch):
    stages = feature_model("book_title", TERMS)
    estimators = [ML.boosted(max_iter=3, max_depth=2), ML.boosted(max_iter=2, max_depth=3), ML.forest(num_trees=3, max_depth=2)]
    apart = [trees(ML.fit(stages, e, rows)) for e in estimators]
    passes, grow_level = [], T.grow_level
    monkeypatch.setattr(T, "grow_level", lambda *args: passes.append(args[3]) or grow_level(*args))
    assert [trees(m) for m in ML.fit_all(stages, estimators, rows)] == apart
    assert passes.count("variance") == 6 and passes.count("gini") == 2
