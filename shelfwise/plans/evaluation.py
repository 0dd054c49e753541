"""Metric jobs over the labelled test file, and decoding predicted classes to names.

These jobs use a stand-in prediction (class 1 when the rating is at least
7) so the metric operators can be checked on their own, apart from any model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.values import label_name, parse_number
from shelfwise.operators.cleaning import INDEX, LABEL, RATING
from shelfwise.operators import metrics as M
from shelfwise.plans.common import NUMBER_SQL, clean_sql, clean_table
from shelfwise.sources.tables import read_table

STAND_IN_MIN_RATING = 7


def stand_in_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean test rows with ``label`` and a rating-based stand-in ``prediction``."""
    rows = clean_table(spark, data_dir, "test_ratings")
    pred = F.when(F.col(RATING) >= STAND_IN_MIN_RATING, F.lit(1.0)).otherwise(F.lit(0.0))
    return rows.select(F.col(LABEL).alias("label"), pred.alias("prediction"))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_counts(stand_in_predictions(spark, data_dir), "label", "prediction")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_matrix(stand_in_predictions(spark, data_dir), "label", "prediction")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counts(spark, data_dir)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.with_rates(_counts(spark, data_dir)).select("accuracy")


def precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.with_rates(_counts(spark, data_dir)).select("precision")


def recall(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.with_rates(_counts(spark, data_dir)).select("recall")


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.with_rates(_counts(spark, data_dir)).select("f1")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.classification_report(_counts(spark, data_dir))


STAND_IN_SQL = f"""
SELECT should_read AS label, CASE WHEN book_rating >= {STAND_IN_MIN_RATING} THEN 1.0 ELSE 0.0 END AS prediction
FROM ({clean_sql('test_ratings')}) c
"""

CONFUSION_COUNTS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE label = 0 AND prediction = 0) AS BIGINT) AS tn,
       CAST(count(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE label = 1 AND prediction = 0) AS BIGINT) AS fn,
       CAST(count(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS tp
FROM ({STAND_IN_SQL}) s
"""

CONFUSION_MATRIX_SQL = f"""
WITH s AS ({STAND_IN_SQL}),
cells AS (SELECT * FROM (VALUES (0.0), (1.0)) a(label), (VALUES (0.0), (1.0)) b(prediction))
SELECT cells.label, cells.prediction, CAST(count(s.label) AS BIGINT) AS rows
FROM cells LEFT JOIN s ON s.label = cells.label AND s.prediction = cells.prediction
GROUP BY cells.label, cells.prediction
"""

_RATES_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL})
SELECT coalesce((tp + tn) / nullif(tn + fp + fn + tp, 0), 0.0) AS accuracy,
       coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1
FROM c
"""

ACCURACY_SQL = f"SELECT accuracy FROM ({_RATES_SQL}) r"
PRECISION_SQL = f"SELECT precision FROM ({_RATES_SQL}) r"
RECALL_SQL = f"SELECT recall FROM ({_RATES_SQL}) r"
F1_SCORE_SQL = f"SELECT f1 FROM ({_RATES_SQL}) r"

CLASSIFICATION_REPORT_SQL = f"""
WITH c AS ({CONFUSION_COUNTS_SQL}),
k AS (SELECT 'Shouldn''t Read' AS row_name, tn AS t, fn AS wrong_pred, fp AS missed, tn + fp AS support FROM c
      UNION ALL SELECT 'Should Read', tp, fp, fn, tp + fn FROM c),
m AS (SELECT row_name, coalesce(t / nullif(t + wrong_pred, 0), 0.0) AS precision,
             coalesce(t / nullif(t + missed, 0), 0.0) AS recall,
             coalesce(2 * t / nullif(2 * t + wrong_pred + missed, 0), 0.0) AS f1, support FROM k)
SELECT row_name, precision, recall, f1, CAST(support AS BIGINT) AS support FROM m
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM m
UNION ALL SELECT 'weighted avg', coalesce(sum(precision * support) / nullif(sum(support), 0), 0.0),
                 coalesce(sum(recall * support) / nullif(sum(support), 0), 0.0),
                 coalesce(sum(f1 * support) / nullif(sum(support), 0), 0.0), CAST(sum(support) AS BIGINT) FROM m
"""


def decode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class names for stand-in predictions (the test file's label read as a number)."""
    rows = read_table(spark, data_dir, "test_ratings")
    value = parse_number(F.col(LABEL))
    return rows.select(INDEX, value.alias("value"), label_name(value).alias("label_name"))


DECODE_LABEL_SQL = f"""
SELECT row_index, should_read AS value,
       CASE WHEN should_read IS NULL THEN NULL WHEN should_read = 0 THEN 'Shouldn''t Read' ELSE 'Should Read' END AS label_name
FROM (SELECT row_index, {NUMBER_SQL.format(c='should_read')} AS should_read FROM test_ratings) t
"""
