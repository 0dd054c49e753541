"""Laws of the jobs whose output has no exact reference SQL: samples, estimates, forms, training."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shelfwise.functions.hashing import is_held_out
from shelfwise.plans import corpus, text, training
from shelfwise.plans.common import clean_sql, clean_table, output_dir, tokens_sql
from shelfwise.sources.models import load_model
from tests.oracle import duck


def test_sample_size_and_membership(spark, sf01):
    rows = corpus.sample_test_rows(spark, sf01)
    n = clean_table(spark, sf01).count()
    k = rows.count()
    assert abs(k - 0.3 * n) <= 4 * math.sqrt(0.21 * n) + 1
    assert rows.exceptAll(clean_table(spark, sf01)).count() == 0


def test_heavy_terms_within_bounds(spark, sf01):
    got = {r.term: r.tf_estimate for r in text.approx_term_frequency(spark, sf01).collect()}
    con = duck(sf01)
    exact = dict(con.sql(f"SELECT t, count(*) FROM (SELECT unnest({tokens_sql('book_title')}) AS t "
                         f"FROM ({clean_sql('book_ratings')}) c) GROUP BY t").fetchall())
    total = sum(exact.values())
    for term, tf in exact.items():
        if tf >= 0.001 * total:
            assert term in got
        if tf < 0.0005 * total:
            assert term not in got
    assert all(abs(got[t] - exact[t]) <= 0.0005 * total for t in got)


def test_distinct_estimates_within_two_percent(spark, sf01):
    r = text.approx_distinct_terms(spark, sf01).collect()[0]
    con = duck(sf01)
    terms = con.sql(f"SELECT count(DISTINCT t) FROM (SELECT unnest({tokens_sql('book_title')}) AS t "
                    f"FROM ({clean_sql('book_ratings')}) c)").fetchall()[0][0]
    titles = con.sql("SELECT count(DISTINCT book_title) FROM book_ratings").fetchall()[0][0]
    assert abs(r.distinct_terms - terms) <= 0.02 * terms
    assert abs(r.distinct_titles - titles) <= 0.02 * titles


def test_prepare_corpus_side_outputs(spark, sf001):
    from shelfwise.sources.csv import read_csv

    vocab = text.prepare_corpus(spark, sf001, min_df=5)
    assert vocab.count() > 0
    sample = read_csv(spark, output_dir(spark, sf001, "test_sample_csv"))
    assert "row_index" not in sample.columns
    n = clean_table(spark, sf001).count()
    assert abs(sample.count() - 0.3 * n) <= 4 * math.sqrt(0.21 * n) + 1
    loaded = text.feature_stages(spark, sf001)
    assert loaded.stages[-1].vocabulary == [r.term for r in vocab.orderBy("term_index").collect()]
    text.prepare_corpus(spark, sf001)


def test_daily_share(spark, sf001):
    rows = training.prediction_share_by_day(spark, sf001).collect()
    requests = spark.read.parquet(f"{sf001}/title_requests.parquet")
    first = requests.groupBy("request_id").agg(F.min_by("book_title", "received_at").alias("t"))
    assert sum(r.requests for r in rows) == first.filter(F.col("t").isNotNull()).count()
    assert all(r.share == r.predicted_positive / r.requests for r in rows)


def test_served_accuracy_counts_each_labelled_request_once(spark, odd):
    votes, first = defaultdict(int), {}
    for r in clean_table(spark, odd, "test_ratings").collect():
        votes[r.book_title] += 1 if r.should_read == 1 else -1
    for r in spark.read.parquet(f"{odd}/title_requests.parquet").orderBy("received_at").collect():
        first.setdefault(r.request_id, r)
    titles = [t for t, lead in votes.items() if lead]
    predicted = {
        (kind, r.book_title): int(r.prediction)
        for kind, name in training.KINDS.items()
        for r in training.predict_titles(spark, odd, titles, name).collect()
    }
    expected = Counter()
    for r in first.values():
        kind = (r.model_kind or "").strip().lower()
        if votes.get(r.book_title) and kind in training.KINDS:
            expected[kind, int(votes[r.book_title] > 0), predicted[kind, r.book_title]] += 1
    rows = training.served_accuracy_by_day(spark, odd).collect()
    found = Counter()
    for r in rows:
        assert r.tn + r.fp + r.fn + r.tp == r.requests and r.tp + r.fn == r.positives
        found.update({(r.model, 0, 0): r.tn, (r.model, 0, 1): r.fp, (r.model, 1, 0): r.fn, (r.model, 1, 1): r.tp})
    assert expected and +found == expected
    assert len({(r.day, r.model) for r in rows}) == len(rows)


def test_tuned_thresholds_are_the_best_on_held_out_rows(spark, sf001):
    held_out = clean_table(spark, sf001).where(is_held_out(F.col("book_title")))
    n = clean_table(spark, sf001, "test_ratings").count()
    rows = training.tuned_threshold_evaluation(spark, sf001).collect()
    saved = {r.model: r.threshold for r in spark.read.parquet(output_dir(spark, sf001, "models/tuned_thresholds")).collect()}
    assert saved == {r.model: r.threshold for r in rows} and set(saved) == {"rf", "gbt"}
    for r in rows:
        model = load_model(output_dir(spark, sf001, f"models/tuned_{r.model}"))
        scored = [(x.probability[1], x.should_read) for x in model.transform(held_out).collect()]
        positives = sum(y for _, y in scored)
        f1 = {
            t: 2 * sum(y for p, y in scored if p >= t) / (sum(p >= t for p, _ in scored) + positives)
            for t in {p for p, _ in scored}
        }
        assert r.held_out_rows == len(scored)
        assert (r.held_out_f1, r.threshold) == max((value, t) for t, value in f1.items())
        assert r.tn + r.fp + r.fn + r.tp == n


def test_holdout_sides_are_stable(spark, sf01):
    sides = corpus.holdout_split(spark, sf01).join(
        clean_table(spark, sf01).select("row_index", "book_title"), "row_index"
    )
    assert sides.groupBy("book_title").agg(F.countDistinct("side").alias("n")).filter("n > 1").count() == 0


def test_dump_quarantine_has_a_reason_per_incomplete_dump(spark, sf01):
    from shelfwise.plans import dumps
    dumps.tree_dump_nodes(spark, sf01).count()
    held = spark.read.parquet(output_dir(spark, sf01, "dump_quarantine"))
    status = dumps.tree_dump_validation(spark, sf01)
    assert held.count() == status.filter("status <> 'complete'").count()
    assert {r.reason for r in held.collect()} <= {"null", "cut_off"}


def test_evaluate_the_exported_test_file(spark, sf001):
    from shelfwise.operators.cleaning import clean
    from shelfwise.sources.csv import read_csv

    text.prepare_corpus(spark, sf001)
    path = output_dir(spark, sf001, "test_sample_csv")
    columns = "book_title string, book_author string, book_rating string, should_read string"
    n = clean(read_csv(spark, path, columns)).count()
    for job in (training.rf_evaluate, training.gbt_evaluate):
        r = job(spark, sf001, test_csv=path).collect()[0]
        assert r.tn + r.fp + r.fn + r.tp == n


def test_predict_titles_by_hand(spark, sf001):
    # Made-up titles: numeric-looking, quoted, empty and missing.
    out = training.predict_titles(spark, sf001, ["1984", 'Say "hi", world', "", None]).collect()
    assert [r.book_title for r in out] == ["1984", 'Say "hi", world', "", None]
    assert out[3].prediction is None and out[3].label_name is None
    assert all(r.prediction in (0.0, 1.0) for r in out[:3])
