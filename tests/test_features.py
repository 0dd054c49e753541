"""Tokens, stop words, the vocabulary and word-count vectors."""

from __future__ import annotations

from collections import Counter

from pyspark.ml.feature import RegexTokenizer
from pyspark.sql import functions as F

from shelfwise.functions.text import tokens
from shelfwise.operators.features import (
    feature_model, rank_terms, term_stats, vector_entries, vocabulary, vocabulary_terms,
)

# Made-up titles; the six clean rows of a small labelled corpus.
TITLES = ["The Blue Harbor", "Blue Sky, Blue Sea", "The Keeper's Garden", "A Dull Manual", "The Dull Garden", "!!!"]


def titles(spark):
    return spark.createDataFrame([(t,) for t in TITLES], "book_title string").withColumn("words", tokens("book_title"))


def test_token_examples(spark):
    texts = ["1984", 'Say "hi", world', "Café Müller", "snake_case 2nd-ed.", "the THE the", "", None, "Привет мир"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(tokens("t")).collect()]
    assert got == [["1984"], ["say", "hi", "world"], ["caf", "m", "ller"], ["snake_case", "2nd", "ed"],
                   ["the", "the", "the"], [], None, []]


def test_tokens_match_regex_tokenizer(spark):
    texts = ["Café Müller", "snake_case 2nd-ed.", "  lead and trail  ", "UPPER lower", "a--b__c", "x\ny"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    stock = RegexTokenizer(inputCol="t", outputCol="w", pattern="\\W").transform(df)
    assert [r.w for r in stock.collect()] == [r[0] for r in df.select(tokens("t")).collect()]


def test_vocabulary_fixture(spark):
    vocab = vocabulary(titles(spark), "words", min_df=2, vocab_size=10)
    got = [tuple(r) for r in vocab.orderBy("term_index").collect()]
    assert got == [(0, "blue", 3, 2), (1, "the", 3, 3), (2, "dull", 2, 2), (3, "garden", 2, 2)]


def test_vocabulary_cap_and_partitioning(spark):
    df = titles(spark)
    assert vocabulary(df, "words", 2, 2).count() == 2
    a = [tuple(r) for r in vocabulary(df.repartition(5), "words", 1, 100).orderBy("term_index").collect()]
    b = [tuple(r) for r in vocabulary(df.coalesce(1), "words", 1, 100).orderBy("term_index").collect()]
    assert a == b


def test_term_stats_counts_first_occurrence_once(spark):
    df = spark.createDataFrame([(["b", "a", "b", "b"],), (["b"],)], "words array<string>")
    got = {r.term: (r.tf, r.df) for r in rank_terms(term_stats(df, "words"), 1, 10).collect()}
    assert got == {"b": (4, 2), "a": (1, 1)}


def test_stop_words_removed_before_vocabulary(spark):
    df = titles(spark)
    model = feature_model("book_title", ["blue", "dull", "garden"], stop_words=["the", "a", "s"])
    out = model.transform(df.drop("words")).select("filtered").collect()
    assert out[0].filtered == ["blue", "harbor"]
    assert out[2].filtered == ["keeper", "garden"]


def test_vectors_fixture(spark):
    model = feature_model("book_title", ["blue", "the", "dull", "garden"])
    df = spark.createDataFrame([(t,) for t in TITLES + [None]], "book_title string")
    rows = model.transform(df).select(vector_entries("features").alias("e")).collect()
    dense = []
    for r in rows:
        v = [0, 0, 0, 0]
        for i, c in zip(r.e.indices, r.e["values"]):
            v[i] = int(c)
        dense.append(v)
    assert dense == [[1, 1, 0, 0], [2, 0, 0, 0], [0, 1, 0, 1], [0, 0, 1, 0], [0, 1, 1, 1], [0, 0, 0, 0], [0, 0, 0, 0]]


def test_vocabulary_terms_in_index_order(spark):
    vocab = vocabulary(titles(spark), "words", 2, 10)
    assert vocabulary_terms(vocab) == ["blue", "the", "dull", "garden"]


def test_empty_vocabulary_counts_nothing_and_trains_nothing(spark):
    import pytest

    from shelfwise.operators.models import fit, forest

    rows = spark.createDataFrame([("a b", 1.0), (None, 0.0)], "book_title string, should_read double")
    stages = feature_model("book_title", [])
    assert [list(r.features.indices) for r in stages.transform(rows).collect()] == [[], []]
    with pytest.raises(ValueError, match="vocabulary is empty"):
        fit(stages, forest(), rows)


def test_class_counts_agree_with_brute_force(spark):
    rows = [(["a", "b", "a"], 1.0), (["a"], 0.0), (["c"], 1.0), (["a", "c"], 1.0)]
    df = spark.createDataFrame(rows, "words array<string>, y double")
    stats = term_stats(df, "words", {"_y": F.col("y")}).filter("first")
    got = Counter((r.term, r._y) for r in stats.collect())
    want = Counter((t, y) for w, y in rows for t in set(w))
    assert got == want
