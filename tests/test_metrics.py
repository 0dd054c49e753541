"""Confusion counts, rates and the classification report."""

from __future__ import annotations

import pytest

from shelfwise.operators.metrics import binary_metrics, classification_report, confusion_counts, confusion_matrix


def pairs(spark, rows):
    return spark.createDataFrame(rows, "y double, p double")


FIXTURE = [(1.0, 1.0)] * 3 + [(1.0, 0.0)] * 2 + [(0.0, 1.0)] + [(0.0, 0.0)] * 2


def test_counts_and_rates(spark):
    r = binary_metrics(pairs(spark, FIXTURE), "y", "p").collect()[0]
    assert (r.tn, r.fp, r.fn, r.tp) == (2, 1, 2, 3)
    assert r.accuracy == pytest.approx(0.625)
    assert r.precision == pytest.approx(0.75)
    assert r.recall == pytest.approx(0.6)
    assert r.f1 == pytest.approx(2 / 3)


def test_single_class_gives_four_cells_and_zero_rates(spark):
    r = binary_metrics(pairs(spark, [(0.0, 0.0)] * 3), "y", "p").collect()[0]
    assert (r.tn, r.fp, r.fn, r.tp) == (3, 0, 0, 0)
    assert (r.accuracy, r.precision, r.recall, r.f1) == (1.0, 0.0, 0.0, 0.0)


def test_empty_input(spark):
    r = binary_metrics(pairs(spark, []), "y", "p").collect()[0]
    assert (r.tn, r.fp, r.fn, r.tp, r.accuracy) == (0, 0, 0, 0, 0.0)


def test_matrix_has_four_rows(spark):
    got = {(r.label, r.prediction): r.rows for r in confusion_matrix(pairs(spark, [(1.0, 1.0)]), "y", "p").collect()}
    assert got == {(0.0, 0.0): 0, (0.0, 1.0): 0, (1.0, 0.0): 0, (1.0, 1.0): 1}


def test_report_fixture(spark):
    rep = {r.row_name: r for r in classification_report(confusion_counts(pairs(spark, FIXTURE), "y", "p")).collect()}
    expect = {
        "Shouldn't Read": (0.5, 0.666667, 0.571429, 3),
        "Should Read": (0.75, 0.6, 0.666667, 5),
        "macro avg": (0.625, 0.633333, 0.619048, 8),
        "weighted avg": (0.65625, 0.625, 0.630952, 8),
    }
    for name, (p, r, f, s) in expect.items():
        row = rep[name]
        assert (round(row.precision, 6), round(row.recall, 6), round(row.f1, 6), row.support) == (p, r, f, s)


def test_rates_match_stock_evaluator_by_label(spark):
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator

    df = pairs(spark, FIXTURE)
    ev = MulticlassClassificationEvaluator(labelCol="y", predictionCol="p")
    r = binary_metrics(df, "y", "p").collect()[0]
    assert r.precision == pytest.approx(ev.evaluate(df, {ev.metricName: "precisionByLabel", ev.metricLabel: 1.0}))
    assert r.recall == pytest.approx(ev.evaluate(df, {ev.metricName: "recallByLabel", ev.metricLabel: 1.0}))
    assert r.f1 == pytest.approx(ev.evaluate(df, {ev.metricName: "fMeasureByLabel", ev.metricLabel: 1.0}))
    assert r.accuracy == pytest.approx(ev.evaluate(df, {ev.metricName: "accuracy"}))
