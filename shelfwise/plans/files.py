"""Training and evaluating models on users' own labelled CSV files."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import metrics as M
from shelfwise.operators import models as ML
from shelfwise.operators.cleaning import REQUIRED, TITLE
from shelfwise.operators.features import feature_model, vocabulary_terms
from shelfwise.plans.common import MissingColumns, labelled_file, measured
from shelfwise.plans.text import corpus_vocabulary
from shelfwise.plans.training import KINDS, estimator, saved_model
from shelfwise.sources.models import load_model, save_model

# Larger models than the stock ones, for a user who can wait.
FILE_SETTINGS = {
    "rf": {"num_trees": 10, "max_depth": 8, "impurity": "entropy"},
    "gbt": {"max_iter": 10, "max_depth": 4, "step_size": 0.3},
}


def train_and_test_files(
    spark: SparkSession, train_csv: str, test_csv: str, model_dir: str, settings: Mapping[str, dict] = FILE_SETTINGS
) -> DataFrame:
    """Train both models on one labelled CSV file and test them on another.

    Columns are found by header name; title, author, rating and label are
    needed, and a missing one raises an error that names it. The vocabulary is
    the training file's own. Each model is saved with its feature stages as
    ``model_dir``/``rf`` or ``gbt``, replacing an earlier one. One row per model.
    """
    train = labelled_file(spark, train_csv, REQUIRED)
    test = labelled_file(spark, test_csv, REQUIRED)
    stages = feature_model(TITLE, vocabulary_terms(corpus_vocabulary(train)))
    train_rows = train.count()
    results = []
    for name, chosen in settings.items():
        path = f"{model_dir}/{name}"
        save_model(ML.fit(stages, estimator(KINDS[name], **chosen), train), path)
        results.append(measured(load_model(path).transform(test), model=name, train_rows=train_rows))
    rows = F.col("train_rows").cast("long")
    return reduce(DataFrame.unionByName, results).withColumn("train_rows", rows)


def evaluate_files(spark: SparkSession, data_dir: str, files: Mapping[str, str]) -> DataFrame:
    """Both saved models on labelled CSV files, given as name and path; one row per file and model.

    A file needs only a title and a label. One that lacks either has its name in
    ``missing_column`` and null results, and the other files are evaluated all
    the same.
    """
    results = []
    for file, path in files.items():
        missing = None
        try:
            rows = labelled_file(spark, path)
        except MissingColumns as error:
            missing = ", ".join(error.columns)
        for name, kind in KINDS.items():
            head = [F.lit(file).alias("file"), F.lit(name).alias("model"), F.lit(missing).cast("string").alias("missing_column")]
            if missing is None:
                results.append(measured(saved_model(spark, data_dir, kind).transform(rows)).select(*head, "*"))
            else:
                counts = [F.lit(None).cast("long").alias(c) for c in ("test_rows", *M.COUNT_COLUMNS)]
                rates = [F.lit(None).cast("double").alias(c) for c in M.RATE_COLUMNS]
                results.append(spark.range(1).select(*head, *counts, *rates))
    return reduce(DataFrame.unionByName, results)
