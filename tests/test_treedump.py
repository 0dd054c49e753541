"""Parsing ensemble text dumps into node rows, and the tables built from them."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from shelfwise.operators.treedump import parse_dump
from shelfwise.plans import dumps

# A made-up two-tree dump in the debug-text layout.
FOREST = "\n".join([
    "RandomForestClassificationModel: uid=rfc_0, numTrees=2, numClasses=2, numFeatures=10",
    "  Tree 0 (weight 1.0):",
    "    If (feature 3 <= 0.5)",
    "     If (feature 1 <= 1.5)",
    "      Predict: 0.0",
    "     Else (feature 1 > 1.5)",
    "      Predict: 1.0",
    "    Else (feature 3 > 0.5)",
    "     Predict: 1.0",
    "  Tree 1 (weight 1.0):",
    "    Predict: 0.0",
    "",
])

BOOSTED = "\n".join([
    "GBTClassificationModel: uid = gbtc_0, numTrees=2, numClasses=2, numFeatures=10",
    "  Tree 0 (weight 1.0):",
    "    If (feature 2 <= 2.5)",
    "     Predict: -0.25",
    "    Else (feature 2 > 2.5)",
    "     Predict: 1.0E-4",
    "  Tree 1 (weight 0.1):",
    "    If (feature 7 <= 0.5)",
    "     Predict: 0.5",
    "    Else (feature 7 > 0.5)",
    "     Predict: -0.75",
    "",
])


def test_complete_forest():
    status, declared, found, nodes = parse_dump(FOREST)
    assert (status, declared, found) == ("complete", 2, 2)
    assert [(n[0], n[1], n[2], n[3], n[4], n[5]) for n in nodes] == [
        (0, 0, None, "root", 0, False), (0, 1, 0, "left", 1, False), (0, 2, 1, "left", 2, True),
        (0, 3, 1, "right", 2, True), (0, 4, 0, "right", 1, True), (1, 0, None, "root", 0, True),
    ]
    leaf = nodes[3]
    assert leaf[8] == 1.0 and leaf[10] == "feature 3 <= 0.5 AND feature 1 > 1.5"
    assert nodes[5][10] == ""


def test_crlf_and_exponent_numbers():
    status, _, found, nodes = parse_dump(BOOSTED.replace("\n", "\r\n"))
    assert status == "complete" and found == 2
    assert [n[8] for n in nodes if n[5]] == [-0.25, 1.0e-4, 0.5, -0.75]
    assert [n[9] for n in nodes] == [1.0, 1.0, 1.0, 0.1, 0.1, 0.1]


def test_cut_off_dumps():
    cut = FOREST[: FOREST.index("  Tree 1")] + "  Tree 1 (wei"
    assert parse_dump(cut)[:3] == ("cut_off", 2, 1)
    assert parse_dump(FOREST[: FOREST.index("Predict: 1.0") + len("Predict: 1.")])[:3] == ("cut_off", 2, 0)
    assert parse_dump(FOREST[: FOREST.index("Else (feature 3")])[:3] == ("cut_off", 2, 0)
    assert parse_dump("RandomForestClassificationModel: uid=rf")[:3] == ("cut_off", None, 0)
    assert parse_dump(FOREST + "  junk")[0] == "cut_off"
    assert parse_dump(None)[:3] == ("null", None, 0)


def test_mismatched_else_is_incomplete():
    bad = FOREST.replace("Else (feature 1 > 1.5)", "Else (feature 2 > 1.5)")
    assert parse_dump(bad)[:3] == ("cut_off", 2, 0)


def test_tables_over_the_dumps(spark, sf01):
    status = {r.dump_id: r for r in dumps.tree_dump_validation(spark, sf01).collect()}
    raw = spark.read.parquet(f"{sf01}/tree_dumps.parquet")
    assert len(status) == raw.select("dump_id").distinct().count()
    for r in status.values():
        assert r.status in ("null", "complete", "cut_off")
        if r.status == "complete":
            assert r.found_trees == r.declared_trees
    summary = dumps.tree_dump_summary(spark, sf01).collect()
    complete = {d for d, r in status.items() if r.status == "complete"}
    assert {r.dump_id for r in summary} == complete
    assert all(r.num_leaves == (r.num_nodes + 1) // 2 for r in summary)
    per_dump = {}
    for r in summary:
        per_dump[r.dump_id] = per_dump.get(r.dump_id, 0) + 1
    assert all(per_dump[d] == status[d].declared_trees for d in complete)
    paths = dumps.tree_dump_paths(spark, sf01)
    assert paths.count() == sum(r.num_leaves for r in summary)
    assert paths.filter((F.col("depth") > 0) & (F.size(F.split("path", " AND ")) != F.col("depth"))).count() == 0
    use = dumps.tree_dump_feature_use(spark, sf01).collect()
    assert sum(r.splits for r in use) == sum(r.num_nodes - r.num_leaves for r in summary)
    assert all(r.splits >= r.trees and r.trees <= status[r.dump_id].declared_trees for r in use)


def test_drawing_records_nest_every_node(spark, sf01):
    sizes = {(r.dump_id, r.tree_id): r.num_nodes for r in dumps.tree_dump_summary(spark, sf01).collect()}

    def count(rec):
        return 1 + sum(count(c) for c in rec["children"])

    for r in dumps.tree_drawing_records(spark, sf01).collect():
        rec = json.loads(r.record)
        assert "type" not in rec and count(rec) == sizes[(r.dump_id, r.tree_id)]
        for child in rec["children"]:
            assert child["type"] in ("left", "right") and isinstance(child["is_prediction"], bool)
