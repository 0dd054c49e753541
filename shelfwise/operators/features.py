"""Title features: token statistics, the vocabulary, and word-count vectors.

The vocabulary keeps terms found in at least ``min_df`` rows and ranks them by
total count, ties broken by term, so it does not depend on partitioning. It
is at most ``vocab_size`` terms, which bounds everything that is broadcast or
collected to the driver from it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import tokens_sql

WORDS = "words"
FILTERED = "filtered"
FEATURES = "features"
DEFAULT_MIN_DF = 100
DEFAULT_VOCAB_SIZE = 10_000


def marked_tokens(tokens: Column) -> Column:
    """Each token of a row with a flag on its first occurrence in that row.

    Sorting the row's tokens puts repeats side by side, so the flag costs
    O(n log n) per row however long the title is.
    """
    return F.transform(
        tokens,
        lambda x, i: F.struct(x.alias("term"), ((i == 0) | (x != tokens[i - 1])).alias("first")),
    )


def term_stats(df: DataFrame, tokens_col: str = WORDS, extra: dict[str, Column] | None = None) -> DataFrame:
    """Per term: ``tf`` (occurrences) and ``df`` (rows containing it), every row copy counting.

    ``extra`` adds per-row values (for example the label) carried to each
    token, so callers can count rows per class in the same aggregation.
    """
    extra = extra or {}
    sorted_rows = df.select(F.array_sort(F.col(tokens_col)).alias("_sorted"), *[v.alias(k) for k, v in extra.items()])
    exploded = sorted_rows.select(F.explode(marked_tokens(F.col("_sorted"))).alias("_t"), *extra.keys())
    return exploded.select(F.col("_t.term").alias("term"), F.col("_t.first").alias("first"), *extra.keys())


def rank_terms(stats: DataFrame, min_df: int = DEFAULT_MIN_DF, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """Vocabulary ``term_index, term, tf, df`` from per-token rows of :func:`term_stats`.

    One aggregation (combined map-side, so a very common term costs one row
    per task), then a top-``vocab_size`` selection, which never sorts the
    whole term table.
    """
    agg = stats.groupBy("term").agg(F.count(F.lit(1)).alias("tf"), F.count_if("first").alias("df"))
    top = agg.filter(F.col("df") >= min_df).orderBy(F.desc("tf"), F.asc("term")).limit(vocab_size)
    order = Window.orderBy(F.desc("tf"), F.asc("term"))
    return top.select((F.row_number().over(order) - 1).cast("int").alias("term_index"), "term", "tf", "df")


def vocabulary(df: DataFrame, tokens_col: str = WORDS, min_df: int = DEFAULT_MIN_DF,
               vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """The vocabulary table ``term_index, term, tf, df`` of a tokenized table."""
    return rank_terms(term_stats(df, tokens_col), min_df, vocab_size)


def vocabulary_terms(vocab: DataFrame) -> list[str]:
    """The terms of a vocabulary table in index order (at most ``vocab_size`` of them)."""
    return [r.term for r in vocab.orderBy("term_index").select("term").collect()]


# Stands for an empty vocabulary, which Spark ML refuses; no token is empty, so it counts nothing.
NO_TERM = ""


def model_terms(feature_stages: PipelineModel) -> list[str]:
    """The vocabulary of fitted feature stages, in index order."""
    return [term for term in feature_stages.stages[-1].vocabulary if term != NO_TERM]


def tokenizer(text_col: str, output_col: str = WORDS) -> SQLTransformer:
    """A pipeline stage adding the title tokens; null text gives an empty list."""
    return SQLTransformer(statement=f"SELECT *, {tokens_sql(text_col)} AS `{output_col}` FROM __THIS__")


def stop_word_remover(words: list[str], input_col: str = WORDS, output_col: str = FILTERED) -> StopWordsRemover:
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, stopWords=list(words), caseSensitive=False)


def feature_model(text_col: str, terms: list[str], stop_words: list[str] | None = None,
                  binary: bool = False) -> PipelineModel:
    """Tokenizer (+ optional stop-word removal) and word counts over ``terms`` as one model.

    ``binary`` gives term presence (0 or 1) instead of counts. Without terms
    every vector is empty.
    """
    stages = [tokenizer(text_col)]
    counted = WORDS
    if stop_words is not None:
        stages.append(stop_word_remover(stop_words))
        counted = FILTERED
    stages.append(CountVectorizerModel.from_vocabulary(terms or [NO_TERM], inputCol=counted, outputCol=FEATURES, binary=binary))
    return PipelineModel(stages)


def vector_entries(features: Column | str = FEATURES) -> Column:
    """The ``indices`` and ``values`` of an ML vector column as a native struct."""
    f = F.col(features) if isinstance(features, str) else features
    return F.unwrap_udt(f)
