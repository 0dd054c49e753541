"""Restored models against walking their nodes by hand, and explanations against scoring shortened titles one by one."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from shelfwise.operators.treedump import parse_dump
from shelfwise.plans import inspection, training
from shelfwise.plans.common import clean_table
from shelfwise.plans.text import feature_stages
from shelfwise.operators.features import model_terms


def leaf_value(nodes: dict, counts: Counter) -> float:
    at = 0
    while not nodes[at][5]:
        side = "left" if counts[nodes[at][6]] <= nodes[at][7] else "right"
        (at,) = (n for n, node in nodes.items() if node[2] == at and node[3] == side)
    return nodes[at][8]


def test_restored_models_equal_walking_their_nodes(spark, sf01):
    found = {r.model_kind: r for r in inspection.restored_model_evaluation(spark, sf01).collect()}
    dumps = spark.read.parquet(f"{sf01}/tree_dumps.parquet").collect()
    index = {term: i for i, term in enumerate(model_terms(feature_stages(spark, sf01)))}
    rows = clean_table(spark, sf01, "test_ratings").groupBy("book_title", "should_read").count().collect()
    assert set(found) == {"rf", "gbt"}
    for kind, row in found.items():
        complete = [d for d in dumps if d.model_kind == kind and parse_dump(d.dump_text)[0] == "complete"]
        newest = max(complete, key=lambda d: (d.created_at, d.dump_id))
        trees: dict = {}
        for node in parse_dump(newest.dump_text)[3]:
            trees.setdefault(node[0], {})[node[1]] = node
        cells: Counter = Counter()
        for title, label, n in rows:
            counts = Counter(index.get(w) for w in re.findall("[a-z0-9_]+", title.lower()))
            values = [(leaf_value(nodes, counts), nodes[0][9]) for nodes in trees.values()]
            votes = sum(v == 1 for v, _ in values)
            positive = votes * 2 > len(values) if kind == "rf" else sum(v * w for v, w in values) > 0
            cells[int(label), positive] += n
        assert row.dump_id == newest.dump_id
        assert (row.tn, row.fp, row.fn, row.tp) == tuple(cells[k] for k in ((0, False), (0, True), (1, False), (1, True)))


def test_explanations_equal_scoring_shortened_titles(spark, sf01):
    explained = inspection.explain_predictions(spark, sf01).cache()
    assert explained.count() > 0 and explained.groupBy("model", "book_title", "term").count().where("count > 1").count() == 0
    titles = [r.book_title for r in explained.select("book_title").distinct().orderBy(F.xxhash64("book_title")).limit(12).collect()]
    for name, kind in training.KINDS.items():
        model = training.saved_model(spark, sf01, kind)
        tried = [
            (title, word, re.sub(rf"(?<![a-z0-9_]){word}(?![a-z0-9_])", " ", title.lower()))
            for title in titles for word in {*re.findall("[a-z0-9_]+", title.lower())}
        ]
        whole = {r.book_title: r for r in model.transform(spark.createDataFrame([(t,) for t in titles], "book_title string")).collect()}
        shorter = model.transform(spark.createDataFrame(tried, "whole string, term string, book_title string")).collect()
        wanted = {
            (r.whole, r.term): (round(whole[r.whole].probability[1] - r.probability[1], 9), whole[r.whole].prediction != r.prediction)
            for r in shorter if abs(whole[r.whole].probability[1] - r.probability[1]) > 1e-9
        }
        found = explained.where((F.col("model") == name) & F.col("book_title").isin(titles)).collect()
        assert {(r.book_title, r.term): (round(r.effect, 9), r.flips) for r in found} == wanted


def test_titles_of_the_same_telling_words_are_scored_once(spark, sf01, monkeypatch):
    scored = []

    class Watched:
        """A model that remembers the rows it is given."""

        def __init__(self, model):
            self.model, self.stages = model, model.stages

        def transform(self, rows):
            scored.append(rows)
            return self.model.transform(rows)

    monkeypatch.setattr(inspection, "saved_model", lambda *of: Watched(training.saved_model(*of)))
    inspection.explain_predictions(spark, sf01)
    for whole in scored[::2]:
        words = [tuple(sorted(re.findall("[a-z0-9_]+", r.book_title.lower()))) for r in whole.collect()]
        assert words and len(words) == len(set(words))
