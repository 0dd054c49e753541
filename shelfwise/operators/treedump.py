"""Text dumps of fitted tree ensembles as tables.

A dump is the ensemble's debug text: a header line naming ``numTrees``, then
per tree a line ``  Tree K (weight W):`` followed by its nodes in pre-order,
indented one space per level below four spaces: ``If (feature F <= T)``, the
left subtree, ``Else (feature F > T)``, the right subtree; or ``Predict: V``
for a leaf. Lines may end in LF or CRLF. A number needs digits on both sides
of its point.

Parsing one dump is a walk over its own lines, so it runs as a small
per-row Python helper inside ``mapInPandas``; everything computed from the
resulting node rows (sizes, depths, paths, feature use, drawings) is Spark
aggregation over that table.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.shipping import ship_by_value

ship_by_value(__name__)

NUMBER = r"-?\d+\.\d+(?:[eE][-+]?\d+)?"
HEADER = re.compile(r"^\w*Model: uid ?= ?[^,]*, numTrees=(\d+), numClasses=\d+, numFeatures=\d+$")
TREE = re.compile(rf"^  Tree (\d+) \(weight ({NUMBER})\):$")
NODE = re.compile(rf"^( {{4,}})(?:If \((feature (\d+) <= ({NUMBER}))\)|Else \((feature (\d+) > ({NUMBER}))\)|Predict: ({NUMBER}))$")

STATUS_SCHEMA = "dump_id long, status string, declared_trees int, found_trees int"
NODE_SCHEMA = (
    "dump_id long, model_kind string, tree_id int, node_id int, parent_id int, side string, depth int, "
    "is_leaf boolean, feature_index int, threshold double, prediction double, tree_weight double, path string"
)
RECORD_SCHEMA = "dump_id long, tree_id int, record string"


class _Incomplete(Exception):
    pass


def _lines(text: str) -> list[str]:
    return [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")]


def _tree(lines: list[str], pos: int, tree_id: int, weight: float) -> tuple[list[tuple], int]:
    """Nodes of one tree starting at line ``pos``; raises ``_Incomplete`` if the tree is cut short."""
    nodes: list[tuple] = []

    def walk(pos: int, depth: int, parent: int | None, side: str, path: list[str]) -> int:
        if pos >= len(lines):
            raise _Incomplete
        m = NODE.match(lines[pos])
        if not m or len(m.group(1)) != 4 + depth or m.group(5) is not None:
            raise _Incomplete
        node_id = len(nodes)
        if m.group(8) is not None:
            nodes.append((tree_id, node_id, parent, side, depth, True, None, None, float(m.group(8)), weight,
                          " AND ".join(path)))
            return pos + 1
        feature, threshold, condition = int(m.group(3)), m.group(4), m.group(2)
        nodes.append((tree_id, node_id, parent, side, depth, False, feature, float(threshold), None, weight, None))
        pos = walk(pos + 1, depth + 1, node_id, "left", path + [condition])
        if pos >= len(lines):
            raise _Incomplete
        e = NODE.match(lines[pos])
        if (not e or e.group(5) is None or len(e.group(1)) != 4 + depth
                or int(e.group(6)) != feature or e.group(7) != threshold):
            raise _Incomplete
        return walk(pos + 1, depth + 1, node_id, "right", path + [e.group(5)])

    end = walk(pos, 0, None, "root", [])
    return nodes, end


def parse_dump(text: str | None) -> tuple[str, int | None, int, list[tuple]]:
    """``(status, declared_trees, found_trees, nodes)`` of one dump; nodes only when complete."""
    if text is None:
        return "null", None, 0, []
    lines = _lines(text)
    header = HEADER.match(lines[0])
    declared = int(header.group(1)) if header else None
    pos, found, nodes = 1, 0, []
    while pos < len(lines):
        m = TREE.match(lines[pos])
        if not m:
            break
        try:
            tree_nodes, pos = _tree(lines, pos + 1, int(m.group(1)), float(m.group(2)))
        except _Incomplete:
            break
        found += 1
        nodes.extend(tree_nodes)
    rest_empty = all(ln == "" for ln in lines[pos:])
    complete = declared is not None and found == declared and rest_empty
    return ("complete" if complete else "cut_off"), declared, found, (nodes if complete else [])


def _status_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = [(d, *parse_dump(t)[:3]) for d, t in zip(pdf["dump_id"], pdf["dump_text"])]
        yield pd.DataFrame(out, columns=["dump_id", "status", "declared_trees", "found_trees"]).astype(
            {"declared_trees": "Int32", "found_trees": "Int32"}
        )


_NODE_COLUMNS = ["dump_id", "model_kind", "tree_id", "node_id", "parent_id", "side", "depth", "is_leaf",
                 "feature_index", "threshold", "prediction", "tree_weight", "path"]


def _node_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for d, k, t in zip(pdf["dump_id"], pdf["model_kind"], pdf["dump_text"]):
            rows.extend((d, k, *n) for n in parse_dump(t)[3])
        out = pd.DataFrame(rows, columns=_NODE_COLUMNS)
        yield out.astype({"tree_id": "Int32", "node_id": "Int32", "parent_id": "Int32", "depth": "Int32",
                          "feature_index": "Int32", "is_leaf": "boolean"})


def distinct_dumps(dumps: DataFrame) -> DataFrame:
    """Each dump once (rows sharing a dump_id are copies)."""
    return dumps.dropDuplicates(["dump_id"])


def dump_status(dumps: DataFrame) -> DataFrame:
    """One row per dump: ``status`` ('null', 'complete' or 'cut_off'), declared and found trees."""
    return dumps.select("dump_id", "dump_text").mapInPandas(_status_batches, STATUS_SCHEMA)


def dump_nodes(dumps: DataFrame) -> DataFrame:
    """One row per node of every complete dump, with the path of conditions to each leaf."""
    return dumps.select("dump_id", "model_kind", "dump_text").mapInPandas(_node_batches, NODE_SCHEMA)


def _record_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("node_id")
    records: dict[int, dict] = {}
    for r in pdf.itertuples(index=False):
        if r.is_leaf:
            rec = {"name": float(r.prediction)}
        else:
            rec = {"name": f"feature_{int(r.feature_index)} <= {r.threshold!r}"}
        if r.side != "root":
            rec["type"] = r.side
            rec["is_prediction"] = bool(r.is_leaf)
        rec["children"] = []
        records[int(r.node_id)] = rec
        if r.side != "root":
            records[int(r.parent_id)]["children"].append(rec)
    root = records[int(pdf["node_id"].iloc[0])]
    return pd.DataFrame({"dump_id": [pdf["dump_id"].iloc[0]], "tree_id": [pdf["tree_id"].iloc[0]],
                         "record": [json.dumps(root)]})


def drawing_records(nodes: DataFrame) -> DataFrame:
    """One nested ``name/type/is_prediction/children`` JSON record per tree, as the tree drawings use.

    Grouped by tree, so a group is one tree's nodes (bounded by its depth).
    """
    cols = ["dump_id", "tree_id", "node_id", "parent_id", "side", "is_leaf", "feature_index", "threshold", "prediction"]
    return nodes.select(*cols).groupBy("dump_id", "tree_id").applyInPandas(_record_group, RECORD_SCHEMA)


def tree_summary(nodes: DataFrame) -> DataFrame:
    """Per tree: nodes, leaves, depth (longest root-to-leaf path in splits) and weight."""
    return nodes.groupBy("dump_id", "model_kind", "tree_id").agg(
        F.count(F.lit(1)).cast("int").alias("num_nodes"),
        F.count_if("is_leaf").cast("int").alias("num_leaves"),
        F.max("depth").cast("int").alias("depth"),
        F.first("tree_weight").alias("tree_weight"),
    )


def feature_use(nodes: DataFrame) -> DataFrame:
    """Per dump and split feature: split nodes on it and trees using it."""
    splits = nodes.filter(~F.col("is_leaf"))
    return splits.groupBy("dump_id", "feature_index").agg(
        F.count(F.lit(1)).alias("splits"), F.countDistinct("tree_id").cast("int").alias("trees")
    )
