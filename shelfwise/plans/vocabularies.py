"""Choosing and maintaining the title vocabulary: stop-word lists, telling terms, and new deliveries of ratings."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.hashing import is_held_out
from shelfwise.functions.values import trimmed
from shelfwise.operators import models as ML
from shelfwise.operators.cleaning import LABEL, TITLE
from shelfwise.operators.features import (
    DEFAULT_MIN_DF, DEFAULT_VOCAB_SIZE, WORDS, feature_model, term_stats, vocabulary_terms,
)
from shelfwise.plans import store
from shelfwise.plans.common import clean_table, measured, output_dir
from shelfwise.plans.text import with_tokens
from shelfwise.plans.training import BOOSTED, KINDS, estimator
from shelfwise.session import data_key
from shelfwise.sources.tables import read_table

NO_LIST = "(none)"
TERM_COUNTS = "term_counts"


def _written(df: DataFrame, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = output_dir(spark, data_dir, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def term_counts(rows: DataFrame) -> DataFrame:
    """Per token of the titles: ``tf`` (occurrences) and, of the rows that hold it, ``df`` (all) and ``df_pos`` (labelled 1).

    Counts of separate deliveries add up to the counts of both together.
    """
    first = F.col("first")
    return term_stats(with_tokens(rows), WORDS, {"label": F.col(LABEL)}).groupBy("term").agg(
        F.count(F.lit(1)).alias("tf"), F.count_if(first).alias("df"), F.count_if(first & (F.col("label") == 1)).alias("df_pos")
    )


def top_terms(counts: DataFrame, by: str | Column = "tf", size: int = DEFAULT_VOCAB_SIZE, min_df: int = DEFAULT_MIN_DF) -> DataFrame:
    """The ``size`` terms highest in ``by`` among those in ``min_df`` rows, with ``term_index`` from 0; ties by term."""
    order = [F.desc(by), F.asc("term")]
    top = counts.where(F.col("df") >= min_df).orderBy(*order).limit(size)
    return top.withColumn("term_index", (F.row_number().over(Window.orderBy(*order)) - 1).cast("int"))


def _tokenized_sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Tokens and labels of the training and the held-out side of the corpus, from a table written once."""
    rows = with_tokens(clean_table(spark, data_dir)).select(TITLE, WORDS, LABEL, is_held_out(F.col(TITLE)).alias("held_out"))
    rows = _written(rows, spark, data_dir, "tokenized_corpus")
    return rows.where("NOT held_out"), rows.where("held_out")


def _fit_on_tokens(stages: PipelineModel, kind: str, train: DataFrame) -> tuple[PipelineModel, PipelineModel]:
    """``kind`` fitted on titles that have their tokens: the whole model, and the part of it after the tokenizer."""
    after_tokens = ML.fit(PipelineModel(stages.stages[1:]), estimator(kind), train)
    return PipelineModel([stages.stages[0], *after_tokens.stages]), after_tokens


def stop_word_list_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stop-word list serves the boosted model best, measured on held-out titles; ``(none)`` removes nothing.

    Removing a word leaves the counts of all others as they are, so one count
    of the tokens gives the vocabulary of every list. Each model is saved with
    its feature stages, stop-word removal included. A list that leaves no term
    has null results.
    """
    train, test = _tokenized_sides(spark, data_dir)
    counts = _written(term_counts(train), spark, data_dir, "training_term_counts")
    words = F.array_sort(F.collect_set(F.lower(trimmed("word"))))
    lists = read_table(spark, data_dir, "stop_words").groupBy("list_name").agg(words.alias("words")).collect()
    results = []
    for name, stop_words in [(NO_LIST, None), *lists]:
        kept = counts if stop_words is None else counts.where(~F.col("term").isin(stop_words))
        terms = vocabulary_terms(top_terms(kept))
        # Without terms nothing is predicted: the rates of no rows, all of them made null.
        scored = test.withColumn("prediction", F.lit(None).cast("double"))
        if terms:
            model, after_tokens = _fit_on_tokens(feature_model(TITLE, terms, stop_words), BOOSTED, train)
            store.put(spark, data_dir, f"stop_words/{data_key(name)}", model)
            scored = after_tokens.transform(test)
        result = measured(scored, list_name=name, vocabulary_terms=len(terms))
        results.append(result.select(
            "list_name", "vocabulary_terms", *[F.when(F.lit(bool(terms)), F.col(c)).alias(c) for c in result.columns[2:]]
        ))
    return reduce(DataFrame.unionByName, results)


def chi_squared(rows: int, positives: int) -> Column:
    """Pearson's statistic between the label and a term's presence, from ``df`` and ``df_pos``; 0 if either never varies."""
    df, with_term = F.col("df").cast("double"), F.col("df_pos").cast("double")
    apart = with_term * (rows - positives - (df - with_term)) - (df - with_term) * (positives - with_term)
    return F.coalesce(F.try_divide(apart * apart * rows, df * (rows - df) * positives * (rows - positives)), F.lit(0.0))


def selected_term_training(spark: SparkSession, data_dir: str, selected: int = 500) -> DataFrame:
    """Both models on the terms that best tell the classes apart, and on the frequent ones, measured on held-out titles.

    Tree training holds a number per row and term, so its memory falls with the
    vocabulary. The selected terms are written as a table with their statistic,
    and each model is saved with its feature stages.
    """
    train, test = _tokenized_sides(spark, data_dir)
    rows, positives = train.agg(F.count(F.lit(1)), F.count_if(F.col(LABEL) == 1)).first()
    counts = _written(
        term_counts(train).withColumn("chi_squared", chi_squared(rows, positives)), spark, data_dir, "training_term_statistics"
    )
    chosen = _written(top_terms(counts, "chi_squared", selected), spark, data_dir, "selected_terms")
    results = []
    for term_set, table in (("selected", chosen), ("frequent", top_terms(counts))):
        terms = vocabulary_terms(table)
        for name, kind in KINDS.items():
            model, after_tokens = _fit_on_tokens(feature_model(TITLE, terms), kind, train)
            store.put(spark, data_dir, f"{term_set}_terms_{name}", model)
            results.append(measured(after_tokens.transform(test), model=name, term_set=term_set, vocabulary_terms=len(terms)))
    return reduce(DataFrame.unionByName, results)


def vocabulary_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary after a new delivery of ratings (``test_ratings``), and what the delivery changed.

    The corpus's token counts are saved once; a delivery's counts are added to
    them, so that the corpus isn't counted again. Counts and vocabulary are
    saved for the next delivery. One row per term of the old or the new vocabulary.
    """
    before = _written(term_counts(clean_table(spark, data_dir)), spark, data_dir, TERM_COUNTS)
    delivered = term_counts(clean_table(spark, data_dir, "test_ratings"))
    after = _written(add_counts(before, delivered), spark, data_dir, f"updated_{TERM_COUNTS}")
    new = _written(top_terms(after), spark, data_dir, "updated_vocabulary").select("term", F.col("term_index").alias("new_index"))
    old = top_terms(before).select("term", F.col("term_index").alias("old_index"))
    change = (
        F.when(F.col("old_index").isNull(), "entered").when(F.col("new_index").isNull(), "left")
        .when(F.col("old_index") != F.col("new_index"), "moved").otherwise("kept")
    )
    return old.join(new, "term", "full").join(after, "term").select(
        "term", "old_index", "new_index", "tf", "df", change.alias("change")
    )


def add_counts(*counts: DataFrame) -> DataFrame:
    """Token counts of several deliveries together."""
    together = reduce(DataFrame.unionByName, counts)
    return together.groupBy("term").agg(*[F.sum(c).alias(c) for c in ("tf", "df", "df_pos")])
