"""Vocabularies chosen by stop-word list or statistic, and updated by a delivery, against plain counting."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from shelfwise.functions.hashing import is_held_out
from shelfwise.operators.features import model_terms
from shelfwise.plans import store, vocabularies
from shelfwise.plans.common import clean_table
from shelfwise.session import data_key
from pyspark.ml import PipelineModel


def words(title: str) -> list[str]:
    return re.findall("[a-z0-9_]+", title.lower())


def ranked(tf: Counter, df: Counter, size: int = 10_000) -> list[str]:
    return sorted((t for t in df if df[t] >= 100), key=lambda t: (-tf[t], t))[:size]


@pytest.fixture(scope="module")
def sides(spark, sf01):
    rows = clean_table(spark, sf01)
    held_out = is_held_out(rows["book_title"])
    train = [(r.book_title, int(r.should_read)) for r in rows.where(~held_out).collect()]
    return train, rows.where(held_out).count()


def test_stop_word_lists(spark, sf01, sides):
    train, test_rows = sides
    found = {r.list_name: r for r in vocabularies.stop_word_list_comparison(spark, sf01).collect()}
    lists: dict = {"(none)": set()}
    for r in spark.read.parquet(f"{sf01}/stop_words.parquet").collect():
        lists.setdefault(r.list_name, set()).add(r.word.strip().lower())
    assert set(found) == set(lists)
    tf, df = Counter(), Counter()
    for title, _ in train:
        tf.update(words(title))
        df.update(set(words(title)))
    for name, stops in lists.items():
        wanted = [t for t in ranked(tf, df, 10**9) if t not in stops][:10_000]
        r = found[name]
        assert r.vocabulary_terms == len(wanted) and r.tn + r.fp + r.fn + r.tp == r.test_rows == test_rows
        saved = store.get(spark, sf01, f"stop_words/{data_key(name)}", lambda: None)
        assert model_terms(PipelineModel(saved.stages[:-1])) == wanted
        scored = saved.transform(spark.createDataFrame([("The " + wanted[0],)], "book_title string")).first()
        assert scored.features.numNonzeros() == len({"the", wanted[0]} & set(wanted))


def test_selected_terms(spark, sf01, sides):
    train, test_rows = sides
    rows = vocabularies.selected_term_training(spark, sf01, selected=20).collect()
    assert {(r.model, r.term_set) for r in rows} == {(m, s) for m in ("rf", "gbt") for s in ("selected", "frequent")}
    assert all(r.tn + r.fp + r.fn + r.tp == r.test_rows == test_rows for r in rows)
    df, df_pos = Counter(), Counter()
    for title, label in train:
        df.update(set(words(title)))
        df_pos.update(set(words(title)) if label else ())
    n, p = len(train), sum(label for _, label in train)

    def statistic(term: str) -> float:
        observed = [df_pos[term], df[term] - df_pos[term], p - df_pos[term], n - p - df[term] + df_pos[term]]
        expected = [df[term] * p / n, df[term] * (n - p) / n, (n - df[term]) * p / n, (n - df[term]) * (n - p) / n]
        return sum((o - e) ** 2 / e for o, e in zip(observed, expected)) if min(expected) else 0.0

    wanted = sorted((t for t in df if df[t] >= 100), key=lambda t: (-round(statistic(t), 6), t))[:20]
    saved = store.get(spark, sf01, "selected_terms_gbt", lambda: None)
    assert model_terms(PipelineModel(saved.stages[:-1])) == wanted
    assert {r.vocabulary_terms for r in rows if r.term_set == "selected"} == {20}


def test_updated_vocabulary(spark, sf01):
    tf, df = Counter(), Counter()
    vocabulary = []
    for table in ("book_ratings", "test_ratings"):
        for r in clean_table(spark, sf01, table).select("book_title").collect():
            tf.update(words(r.book_title))
            df.update(set(words(r.book_title)))
        vocabulary.append({t: i for i, t in enumerate(ranked(tf, df))})
    old, new = vocabulary
    wanted = set()
    for term in {*old, *new}:
        a, b = old.get(term), new.get(term)
        change = "entered" if a is None else "left" if b is None else "kept" if a == b else "moved"
        wanted.add((term, a, b, tf[term], df[term], change))
    assert {tuple(r) for r in vocabularies.vocabulary_update(spark, sf01).collect()} == wanted
