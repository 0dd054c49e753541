"""Looking into models: evaluating those that survive only as text dumps, and explaining single predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import tokens
from shelfwise.operators import metrics as M
from shelfwise.operators import models as ML
from shelfwise.operators import treedump as T
from shelfwise.operators.cleaning import TITLE
from shelfwise.operators.restored import restored_prediction, restored_trees
from shelfwise.plans.common import clean_table, titles_with_labels
from shelfwise.plans.text import entries, feature_stages
from shelfwise.plans.training import KINDS, nodes_of, saved_model
from shelfwise.sources.tables import read_table

# Smaller changes of a probability are rounding.
LEAST_EFFECT = 1e-9


def restored_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest complete dump of either model kind, rebuilt as a model and evaluated on the clean test rows.

    Training overwrites saved models, but their text dumps remain. Only the
    chosen dumps are turned into trees; they are one row per kind, and each
    distinct test title is scored once.
    """
    dumps = T.distinct_dumps(read_table(spark, data_dir, "tree_dumps").where(F.col("model_kind").isin(*KINDS)))
    complete = T.dump_status(dumps).where("status = 'complete'").select("dump_id")
    newest = Window.partitionBy("model_kind").orderBy(F.desc("created_at"), F.desc("dump_id"))
    chosen = dumps.join(complete, "dump_id").withColumn("place", F.row_number().over(newest)).where("place = 1")
    models = restored_trees(T.dump_nodes(chosen))
    titles = entries(feature_stages(spark, data_dir).transform(titles_with_labels(clean_table(spark, data_dir, "test_ratings"))))
    counts = titles.select("positives", "negatives", F.map_from_arrays("_e.indices", "_e.values").alias("counts"))
    predicted = restored_prediction(F.col("trees"), F.col("depth"), F.col("model_kind"), F.col("counts"))
    scored = counts.crossJoin(F.broadcast(models)).withColumn("predicted", predicted)
    cells = scored.groupBy("model_kind", "dump_id").agg(*M.title_counts("positives", "negatives", "predicted"))
    return M.with_rates(cells)


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, requested title and word: how the probability changes when the word is left out.

    Only words on a model's splits can change its score. Many titles have the
    same of these, so each such set of words is scored once, whole and without
    each word, for all its titles. ``flips`` says that the predicted class
    changes too.
    """
    titles = read_table(spark, data_dir, "title_requests").select(TITLE).where(F.col(TITLE).isNotNull()).distinct()
    found = None
    for name, kind in KINDS.items():
        model = saved_model(spark, data_dir, kind)
        splits = nodes_of(spark, data_dir, kind, model).where("NOT is_leaf").select("term").distinct()
        # At most one term per split node.
        terms = [row.term for row in splits.collect()]
        telling = F.array_join(F.array_sort(F.filter(tokens(TITLE), lambda word: word.isin(terms))), " ")
        told = titles.withColumn("whole", telling).where("whole <> ''")
        whole = model.transform(told.select(F.col("whole").alias(TITLE)).distinct()).select(
            F.col(TITLE).alias("whole"), ML.p1().alias("p1"), F.col("prediction").alias("class"),
            F.explode(F.array_distinct(tokens(TITLE))).alias("term"),
        )
        without = F.array_join(F.filter(tokens("whole"), lambda word: word != F.col("term")), " ")
        part = model.transform(whole.withColumn(TITLE, without)).select(
            "whole", F.lit(name).alias("model"), "term", "p1", ML.p1().alias("p1_without"),
            (F.col("p1") - ML.p1()).alias("effect"), (F.col("class") != F.col("prediction")).alias("flips"),
        ).where(F.abs("effect") > LEAST_EFFECT)
        part = told.join(part, "whole").select("model", TITLE, "term", "p1", "p1_without", "effect", "flips")
        found = part if found is None else found.unionByName(part)
    return found
