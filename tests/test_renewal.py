"""Reading lists against sorting all books per user, and the laws of retrained and selected models."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shelfwise.functions.hashing import is_held_out
from shelfwise.operators import models
from shelfwise.plans import renewal, store, training
from shelfwise.plans.common import clean_table


def test_reading_lists_equal_sorting_all_books(spark, sf001):
    rows = clean_table(spark, sf001).collect()
    titles, readers = defaultdict(Counter), defaultdict(set)
    for r in rows:
        titles[r.isbn][r.book_title] += 1
        readers[r.isbn].add(r.user_id)
    named = {isbn: min(c, key=lambda t: (-c[t], t.encode())) for isbn, c in titles.items()}
    model = training.saved_model(spark, sf001, training.BOOSTED)
    scored = model.transform(spark.createDataFrame([(t,) for t in set(named.values())], "book_title string")).collect()
    p1 = {r.book_title: r.probability[1] for r in scored}
    order = sorted(named, key=lambda i: (-p1[named[i]], -len(readers[i]), i))
    rated = defaultdict(set)
    for r in spark.read.parquet(f"{sf001}/book_ratings.parquet").select("user_id", "isbn").collect():
        rated[r.user_id].add(r.isbn)
    found = defaultdict(list)
    for r in renewal.user_reading_lists(spark, sf001).orderBy("user_id", "rank").collect():
        found[r.user_id].append((r.rank, r.isbn, r.book_title, round(r.p1, 12), r.readers))
    assert set(found) == set(rated)
    for user, books in rated.items():
        wanted = [i for i in order if i not in books][:10]
        assert found[user] == [
            (n, i, named[i], round(p1[named[i]], 12), len(readers[i])) for n, i in enumerate(wanted, 1)
        ]


def test_ranking_over_many_ranges(spark):
    df = spark.range(5000).select((F.xxhash64("id") % 100_000).alias("x"), "id").repartition(7)
    found = {r.id: r.place for r in renewal.ranked(df, [F.desc("x"), F.asc("id")], "place").collect()}
    wanted = sorted(df.collect(), key=lambda r: (-r.x, r.id))
    assert found == {r.id: n for n, r in enumerate(wanted, 1)}


def test_refreshed_models(spark, sf01, monkeypatch):
    prepared, prepare = [], models.training_rows
    monkeypatch.setattr(models, "training_rows", lambda *given: prepared.append(given) or prepare(*given))
    rows = {r.model: r for r in renewal.refresh_models(spark, sf01).collect()}
    # Once with the delivery and once without, for both kinds of model.
    assert len(prepared) == 2
    held_out = is_held_out(F.col("book_title"))
    corpus, delivery = clean_table(spark, sf01), clean_table(spark, sf01, "test_ratings")
    old, added = corpus.where(~held_out).count(), delivery.where(~held_out).count()
    test = delivery.where(held_out)
    for name, r in rows.items():
        assert (r.old_train_rows, r.new_train_rows, r.test_rows) == (old, old + added, test.count())
        assert r.promoted == (r.new_f1 >= r.old_f1)
        current = store.get(spark, sf01, f"current_{name}", lambda: None)
        scored = current.transform(test).where("prediction = 1")
        assert scored.count() == (r.new_tp + r.new_fp if r.promoted else r.old_tp + r.old_fp)


def test_selected_model(spark, sf01):
    rows = renewal.cross_validated_selection(spark, sf01, depths=(2, 3), trees=2).collect()
    assert [(r.model, r.max_depth) for r in rows] == [("rf", 2), ("rf", 3), ("gbt", 2), ("gbt", 3)]
    n = clean_table(spark, sf01).count()
    assert all(r.tn + r.fp + r.fn + r.tp == n for r in rows)
    (chosen,) = [r for r in rows if r.chosen]
    assert chosen.f1 == max(r.f1 for r in rows) and [r.test_f1 is not None for r in rows] == [r.chosen for r in rows]
