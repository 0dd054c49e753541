"""Growing forests and boosted trees on word counts that stay sparse.

Spark ML lays every training row out over the whole vocabulary, so its memory
grows as rows x terms. Here rows keep only the words they hold. Equal rows are
merged and carry how many of them have either label. Trees grow level by level:
tasks sum up labels per node, word and count, and Spark finds each node's best
split from these sums. Trees that don't wait for each other grow in the same
passes over the rows. They are then stored as an ordinary Spark ML model.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.shipping import ship_by_value
from shelfwise.operators.partitioning import cached_for_training
from shelfwise.session import work_dir
from shelfwise.sources.models import saved_tree_nodes, write_tree_nodes

NEGATIVES, POSITIVES = "negatives", "positives"
# Bits for a word's count in a code of word and count.
COUNT_BITS = 20
# Rows that a task holds at once.
ROWS_PER_BLOCK = 100_000
# Groups of terms among which a node's splits are searched apart.
TERM_GROUPS = 16
# Smaller gains are rounding.
LEAST_GAIN = 1e-12
# Models stored at once.
STORE_THREADS = 8


@dataclass
class Tree:
    """A growing tree as one list per node field; a leaf has feature -1. ``sums``: weight, targets, squared targets."""

    feature: list[int] = field(default_factory=list)
    threshold: list[float] = field(default_factory=list)
    left: list[int] = field(default_factory=list)
    right: list[int] = field(default_factory=list)
    gain: list[float] = field(default_factory=list)
    sums: list[tuple[float, float, float]] = field(default_factory=list)

    def add_leaf(self, sums: tuple[float, float, float] = (0.0, 0.0, 0.0)) -> int:
        for values, value in ((self.feature, -1), (self.threshold, 0.0), (self.left, -1), (self.right, -1), (self.gain, -1.0)):
            values.append(value)
        self.sums.append(sums)
        return len(self.feature) - 1

    def means(self) -> np.ndarray:
        return np.array([s / w if w else 0.0 for w, s, _ in self.sums])

    def routes(self) -> Routes:
        """Where rows go, parents before children."""
        wordless = np.arange(len(self.feature))
        for at in reversed(range(len(wordless))):
            if self.left[at] >= 0:
                wordless[at] = wordless[self.left[at]]
        splits = [
            ((f << COUNT_BITS) + int(self.threshold[at]) + 1, (f + 1) << COUNT_BITS, wordless[at], wordless[self.right[at]])
            for at, f in enumerate(self.feature) if f >= 0
        ]
        return Routes(int(wordless[0]), np.array(splits, np.int64).reshape(-1, 4), self.means())


@dataclass
class Routes:
    """A tree as tasks need it: the leaf of rows without any word, and per split the codes that leave it, whence and whither."""

    start: int
    splits: np.ndarray
    means: np.ndarray


@dataclass
class Growing:
    """A tree that still grows: its largest depth, its place in a forest, the trees before it, and its open nodes."""

    depth: int
    place: int = 0
    before: list[tuple[float, Routes]] = field(default_factory=list)
    tree: Tree = field(default_factory=Tree)
    level: int = 0
    open: list[int] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.open.append(self.tree.add_leaf())


BLOCK_COLUMNS = ["keys", NEGATIVES, POSITIVES, "codes", "starts", "rows"]


class Block:
    """Many rows, and for each word and count (a code) the rows that hold it."""

    def __init__(self, packed: dict[str, bytes]) -> None:
        self.keys = np.frombuffer(packed["keys"], np.uint64)
        self.copies = [np.frombuffer(packed[c], np.int64) for c in (NEGATIVES, POSITIVES)]
        self.codes, self.starts = np.frombuffer(packed["codes"], np.int64), np.frombuffer(packed["starts"], np.int64)
        self.rows = np.frombuffer(packed["rows"], np.int32)
        self.size = len(self.keys)
        self.place = np.repeat(np.arange(len(self.codes), dtype=np.int32), np.diff(self.starts))

    @staticmethod
    def pack(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        keys, negatives, positives, indices, values = (
            table.column(c).combine_chunks() for c in ("key", NEGATIVES, POSITIVES, "indices", "values")
        )
        rows = np.repeat(np.arange(len(keys), dtype=np.int32), indices.value_lengths().to_numpy(zero_copy_only=False))
        counts = np.minimum(values.flatten().to_numpy(zero_copy_only=False), (1 << COUNT_BITS) - 1).astype(np.int64)
        code = (indices.flatten().to_numpy(zero_copy_only=False).astype(np.int64) << COUNT_BITS) | counts
        order = np.argsort(code, kind="stable")
        codes, starts = np.unique(code[order], return_index=True)
        columns = [
            *[c.to_numpy(zero_copy_only=False).astype(np.int64) for c in (keys, negatives, positives)],
            codes, np.append(starts, len(code)).astype(np.int64), rows[order],
        ]
        return pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], BLOCK_COLUMNS)

    def nodes(self, routes: Routes) -> np.ndarray:
        """The node of a tree that each row ends in: rows start where those without words do, and splits send some on."""
        ended = np.full(self.size, routes.start, np.int32)
        bounds = self.starts[np.searchsorted(self.codes, routes.splits[:, :2])]
        for (first, last), (_, _, whence, whither) in zip(bounds, routes.splits):
            rows = self.rows[first:last]
            ended[rows[ended[rows] == whence]] = whither
        return ended


def blocks_of(rows: DataFrame) -> DataFrame:
    """:func:`distinct_rows` packed into blocks, which many passes over them read faster; cached."""
    ship_by_value(__name__)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= ROWS_PER_BLOCK:
                yield Block.pack(held)
                held = []
        if sum(b.num_rows for b in held):
            yield Block.pack(held)

    merged = cached_for_training(rows)
    try:
        blocks = merged.mapInArrow(run, ", ".join(f"{c} binary" for c in BLOCK_COLUMNS)).persist(StorageLevel.MEMORY_AND_DISK)
        blocks.count()
    finally:
        merged.unpersist()
    return blocks


def mixed(keys: np.ndarray) -> np.ndarray:
    """64-bit keys scrambled so that near ones have nothing in common."""
    x = keys + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def poisson_table(mean: int) -> tuple[int, np.ndarray]:
    """The smallest number worth listing of a Poisson draw, and the chances of at most it, one more, and so on."""
    reach = int(12 * math.sqrt(mean)) + 20
    first = max(0, mean - reach)
    numbers = np.arange(first, mean + reach)
    logs = np.concatenate([[0.0], np.cumsum(np.log(mean / numbers[1:]))])
    chances = np.exp(logs - logs.max())
    return first, np.cumsum(chances / chances.sum())


class Bootstrap:
    """How often a tree draws rows that occur several times, from their keys alone.

    Each copy is drawn a Poisson number of times of mean 1. Those of n copies
    add up to one draw of mean n, put together from draws of powers of two.
    """

    def __init__(self, seed: int) -> None:
        self.seed, self.tables = seed, {}

    def draws(self, keys: np.ndarray, copies: np.ndarray, tree: int, label: int) -> np.ndarray:
        total = np.zeros(len(copies), np.int64)
        start = mixed(np.array([(self.seed * 1_000_003 + tree * 2 + label) % (1 << 64)], np.uint64))
        for bit in range(int(copies.max(initial=0)).bit_length()):
            has = np.flatnonzero((copies >> bit) & 1)
            if bit not in self.tables:
                self.tables[bit] = poisson_table(1 << bit)
            first, at_most = self.tables[bit]
            uniform = (mixed(mixed(keys[has] ^ start) + np.uint64(bit)) >> np.uint64(11)) / float(1 << 53)
            total[has] += first + np.minimum(np.searchsorted(at_most, uniform, side="right"), len(at_most) - 1)
        return total


def distinct_rows(featurized: DataFrame, features: str) -> DataFrame:
    """Rows of equal word counts merged: ``indices``, ``values``, ``negatives``, ``positives`` and a ``key`` of the counts."""
    entries = featurized.select(F.unwrap_udt(features).alias("v"), NEGATIVES, POSITIVES)
    return (
        entries.groupBy(F.col("v.indices").alias("indices"), F.col("v.values").alias("values"))
        .agg(F.sum(NEGATIVES).alias(NEGATIVES), F.sum(POSITIVES).alias(POSITIVES))
        .withColumn("key", F.xxhash64("indices", "values"))
    )


def impurity(kind: str, weight: Column, total: Column) -> Column:
    """Weighted impurity of a side, without the part that no split changes (squared targets)."""
    if kind == "variance":
        return -total * total / weight
    share = total / weight
    if kind == "gini":
        return 2 * total * (1 - share)
    return -sum(
        (F.when(p > 0, n * F.log2(p)).otherwise(0.0) for p, n in ((share, total), (1 - share, weight - total))), F.lit(0.0)
    )


def best_splits(sums: DataFrame, kind: str) -> list:
    """Per node: its own sums, and the split of highest gain with the sums of its right side (null without one).

    ``sums`` has one or more rows per node, term and count. The node's own sums
    stand under terms -1 to -TERM_GROUPS, once for each group that the terms are
    dealt to, so that groups can be searched apart. On ties the first term wins.
    """
    dealt = sums.withColumn("part", F.pmod("term", F.lit(TERM_GROUPS))).repartition("node", "part")
    added = dealt.groupBy("node", "part", "term", "count").agg(*[F.sum(c).alias(c) for c in ("w", "s", "q")])
    group = Window.partitionBy("node", "part")
    own = [F.max(F.when(F.col("term") < 0, F.col(c))).over(group).alias(f"node_{c}") for c in ("w", "s", "q")]
    falling = Window.partitionBy("node", "part", "term").orderBy(F.desc("count"))
    right = [F.sum(c).over(falling.rowsBetween(Window.unboundedPreceding, 0)).alias(f"right_{c}") for c in ("w", "s", "q")]
    below = F.lead("count", 1, 0).over(falling) + 0.5
    sides = added.select("*", *right, below.alias("threshold")).select("*", *own)
    w, s = F.col("node_w"), F.col("node_s")
    rw, rs = F.col("right_w"), F.col("right_s")
    gain = (impurity(kind, w, s) - impurity(kind, rw, rs) - impurity(kind, w - rw, s - rs)) / w
    usable = (F.col("term") >= 0) & (rw > 0) & (rw < w)
    split = F.when(usable, F.struct(
        F.round(gain, 12).alias("gain"), (-F.col("term")).alias("term"), (-F.col("threshold")).alias("threshold"),
        "right_w", "right_s", "right_q",
    ))
    return sides.groupBy("node").agg(
        *[F.first(f"node_{c}").alias(c) for c in ("w", "s", "q")], F.max(split).alias("split")
    ).collect()


def grow_level(blocks: DataFrame, terms: int, growing: list[Growing], kind: str, seed: int, bootstrap: bool = False,
               terms_per_node: int | None = None) -> None:
    """Splits the open nodes of all trees in one pass over :func:`blocks_of` the rows.

    ``kind`` is gini or entropy for trees that tell the labels apart. With
    variance they fit what the trees before them leave to explain.
    Each node may split on ``terms_per_node`` random terms, or on all.
    """
    open_nodes = [(g, at) for g, one in enumerate(growing) for at in one.open]
    run = _summing(terms, growing, seed, bootstrap, terms_per_node, kind == "variance")
    tables = blocks.mapInArrow(run, "node long, term int, count int, w double, s double, q double")
    for one in growing:
        one.open = []
    for found in best_splits(tables, kind):
        g, at = open_nodes[found.node]
        one, split = growing[g], found.split
        tree = one.tree
        tree.sums[at] = (found.w, found.s, found.q)
        if one.level == one.depth or split is None or split.gain <= LEAST_GAIN:
            continue
        right = (split.right_w, split.right_s, split.right_q)
        left = tuple(a - b for a, b in zip(tree.sums[at], right))
        tree.feature[at], tree.threshold[at], tree.gain[at] = -split.term, -split.threshold, split.gain
        tree.left[at], tree.right[at] = tree.add_leaf(left), tree.add_leaf(right)
        one.open += [
            child for child, (w, s, _) in ((tree.left[at], left), (tree.right[at], right))
            if one.level + 1 < one.depth and (kind == "variance" or 0 < s < w)
        ]
    for one in growing:
        one.open.sort()
        one.level += 1


def _summing(terms: int, growing: list[Growing], seed: int, bootstrap: bool, terms_per_node: int | None, residuals: bool):
    """The task that sums up targets per open node, term and count."""
    some = terms_per_node is not None and terms_per_node < terms
    trees, first = [], 0
    for one in growing:
        if one.open:
            drawn = some and np.array([
                np.random.default_rng([seed, one.place, at]).choice(terms, terms_per_node, replace=False) for at in one.open
            ], np.int32)
            slots = np.full(len(one.tree.feature), -1, np.int32)
            slots[one.open] = np.arange(len(one.open))
            trees.append((one.place, one.before, one.tree.routes(), slots, drawn, first, len(one.open)))
        first += len(one.open)

    def targets(block: Block, draws: Bootstrap, place: int, before: list[tuple[float, Routes]]) -> list[np.ndarray]:
        """Per row: weight, sum of targets, sum of squared targets."""
        negatives, positives = (
            draws.draws(block.keys, c, place, label) if bootstrap else c for label, c in enumerate(block.copies)
        )
        weight = (negatives + positives).astype(float)
        if not residuals:
            return [weight, positives.astype(float), positives.astype(float)]
        up, down = np.ones(block.size), -np.ones(block.size)
        if before:
            margin = sum(step * routes.means[block.nodes(routes)] for step, routes in before)
            up, down = 4 / (1 + np.exp(2 * margin)), -4 / (1 + np.exp(-2 * margin))
        return [weight, positives * up + negatives * down, positives * up**2 + negatives * down**2]

    def sums(block: Block, draws: Bootstrap, tree: tuple) -> Iterator[pa.RecordBatch]:
        place, before, routes, slots, drawn, first, number = tree
        values = targets(block, draws, place, before)
        slot = slots[block.nodes(routes)]
        slot[values[0] == 0] = -1
        here = np.flatnonzero(slot >= 0)
        own = [np.bincount(slot[here], v[here], number) for v in values]
        node = np.flatnonzero(own[0])
        groups = np.tile(np.arange(TERM_GROUPS), len(node))
        node = np.repeat(node, TERM_GROUPS)
        yield table(node + first, -1 - groups, np.zeros(len(node)), [v[node] for v in own])
        code_terms = block.codes >> COUNT_BITS
        if some:
            allowed = np.zeros((number, terms), bool)
            allowed[np.arange(number)[:, None], drawn] = True
            entry = np.flatnonzero(allowed.any(axis=0)[code_terms][block.place])
        else:
            entry = np.arange(len(block.place))
        at = slot[block.rows[entry]]
        kept = at >= 0
        if some:
            kept &= allowed[at, code_terms[block.place[entry]]]
        entry, at = entry[kept], at[kept].astype(np.int64)
        cell, rows = at * len(block.codes) + block.place[entry], block.rows[entry]
        cells = None
        if number * len(block.codes) > 4 * len(cell):
            cells, cell = np.unique(cell, return_inverse=True)
        added = [np.bincount(cell, v[rows]) for v in values]
        if cells is None:
            cells = np.flatnonzero(added[0])
            added = [v[cells] for v in added]
        if len(cells):
            node, code = np.divmod(cells, len(block.codes))
            code = block.codes[code]
            yield table(node + first, code >> COUNT_BITS, code & ((1 << COUNT_BITS) - 1), added)

    def table(node: np.ndarray, term: np.ndarray, count: np.ndarray, added: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([
            pa.array(node.astype(np.int64)), pa.array(term.astype(np.int32)), pa.array(count.astype(np.int32)),
            *[pa.array(v) for v in added],
        ], ["node", "term", "count", "w", "s", "q"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        draws = Bootstrap(seed)
        for batch in batches:
            for i in range(batch.num_rows):
                block = Block({c: batch.column(c)[i].as_buffer() for c in BLOCK_COLUMNS})
                for tree in trees:
                    yield from sums(block, draws, tree)

    return run


def stored_nodes(tree: Tree, labels: bool, max_depth: int) -> list[tuple]:
    """The nodes of a tree down to ``max_depth`` as Spark ML stores them, parents first.

    In a tree that tells labels apart, two leaves of the same label become one.
    """

    def predicted(at: int) -> float:
        w, s, _ = tree.sums[at]
        return float(2 * s > w) if labels else (s / w if w else 0.0)

    depth = [0] * len(tree.feature)
    for at, (left, right) in enumerate(zip(tree.left, tree.right)):
        if left > 0:
            depth[left] = depth[right] = depth[at] + 1
    leaf = [f < 0 or d >= max_depth for f, d in zip(tree.feature, depth)]
    for at in reversed(range(len(leaf))):
        if labels and not leaf[at]:
            left, right = tree.left[at], tree.right[at]
            leaf[at] = leaf[left] and leaf[right] and predicted(left) == predicted(right)
    order = [0]
    for at in order:
        if not leaf[at]:
            order += [tree.left[at], tree.right[at]]
    place = {at: i for i, at in enumerate(order)}
    nodes = []
    for at in order:
        w, s, q = tree.sums[at]
        stats = [w - s, s] if labels else [w, s, q]
        if leaf[at]:
            below = (-1.0, -1, -1, (-1, [], -1))
        else:
            below = (tree.gain[at], place[tree.left[at]], place[tree.right[at]], (tree.feature[at], [tree.threshold[at]], -1))
        nodes.append((place[at], predicted(at), -1.0, stats, int(w), *below))
    return nodes


def grow_forest(rows: DataFrame, terms: int, depths: list[int], impurity: str, seed: int, bootstrap: bool = True,
                subset: str = "auto") -> list[Tree]:
    """The trees of a forest on :func:`distinct_rows`, one for each number of ``depths``, its largest depth.

    A tree depends on its place in the forest, not on the trees after it, and
    its upper levels not on those below. So a smaller forest of the same other
    settings is the first trees of a larger one, cut off at its own depth.
    """
    blocks = blocks_of(rows)
    try:
        return _forest(blocks, terms, depths, impurity, seed, bootstrap, subset)
    finally:
        blocks.unpersist()


def _forest(blocks: DataFrame, terms: int, depths: list[int], impurity: str, seed: int, bootstrap: bool, subset: str) -> list[Tree]:
    some = subset == "sqrt" or (subset == "auto" and len(depths) > 1)
    growing = [Growing(depth, place) for place, depth in enumerate(depths)]
    while any(one.open for one in growing):
        grow_level(blocks, terms, growing, impurity, seed, bootstrap, math.ceil(math.sqrt(terms)) if some else None)
    return [one.tree for one in growing]


def _boosted(blocks: DataFrame, terms: int, rounds: dict[tuple[int, float, int], int]) -> dict[tuple[int, float, int], list[Tree]]:
    """The trees of several boosted models, each given as depth, step and seed with its number of rounds.

    Every pass over the rows grows a level of each model, whichever round it has come to.
    """
    done = {settings: [] for settings in rounds}
    growing = {settings: Growing(settings[0]) for settings in rounds}
    while growing:
        grow_level(blocks, terms, list(growing.values()), "variance", 0)
        for settings, one in list(growing.items()):
            if one.open:
                continue
            done[settings].append(one.tree)
            if len(done[settings]) < rounds[settings]:
                step = settings[1] if one.before else 1.0
                growing[settings] = Growing(settings[0], before=[*one.before, (step, one.tree.routes())])
            else:
                del growing[settings]
    return done


def fit_classifiers(estimators: list, rows: DataFrame, terms: int) -> list:
    """The classifiers that ``estimators`` describe, grown on :func:`distinct_rows` over ``terms`` terms.

    Boosted models grow side by side, and those that differ in their number of
    rounds alone share their trees. So do forests that differ in size and depth alone.
    """
    rounds, forests = {}, {}
    for e in estimators:
        if isinstance(e, GBTClassifier):
            rounds[_alike(e)] = max(e.getMaxIter(), rounds.get(_alike(e), 0))
        else:
            depths = forests.setdefault(_alike(e), [])
            depths += [0] * (e.getNumTrees() - len(depths))
            depths[: e.getNumTrees()] = [max(d, e.getMaxDepth()) for d in depths[: e.getNumTrees()]]
    blocks = blocks_of(rows)
    try:
        with ThreadPoolExecutor(len(forests) + 1) as pool:
            boosted = pool.submit(_boosted, blocks, terms, rounds)
            grown = {alike: pool.submit(_forest, blocks, terms, depths, *alike[:4]) for alike, depths in forests.items()}
            trees = boosted.result() | {alike: forest.result() for alike, forest in grown.items()}
    finally:
        blocks.unpersist()
    with ThreadPoolExecutor(STORE_THREADS) as pool:
        return list(pool.map(lambda e: fit_classifier(e, rows, terms, trees[_alike(e)]), estimators))


def _alike(estimator) -> tuple:
    """What models must have in common to share trees."""
    if isinstance(estimator, GBTClassifier):
        return estimator.getMaxDepth(), estimator.getStepSize(), estimator.getSeed()
    return (estimator.getImpurity(), estimator.getSeed(), estimator.getBootstrap(), estimator.getFeatureSubsetStrategy(),
            estimator.getNumTrees() > 1)


def fit_classifier(estimator, rows: DataFrame, terms: int, trees: list[Tree] | None = None):
    """The classifier that ``estimator`` describes, grown on :func:`distinct_rows` over ``terms`` terms.

    It may take its trees from those of a larger model, given as ``trees``.
    """
    if trees is None:
        return fit_classifiers([estimator], rows, terms)[0]
    spark = rows.sparkSession
    boosted = isinstance(estimator, GBTClassifier)
    trees = trees[: estimator.getMaxIter() if boosted else estimator.getNumTrees()]
    # A model of the same settings, fitted on two rows without words, gets the grown trees.
    nothing = Vectors.sparse(terms, [], [])
    blank = spark.createDataFrame([(0.0, nothing), (1.0, nothing)], [estimator.getLabelCol(), estimator.getFeaturesCol()])
    blank = blank.coalesce(1).cache()
    model = estimator.fit(blank)
    blank.unpersist()
    path = work_dir(spark, "grown", uuid.uuid4().hex)
    model.write().save(path)
    nodes = [
        (t, node) for t, tree in enumerate(trees) for node in stored_nodes(tree, not boosted, estimator.getMaxDepth())
    ]
    write_tree_nodes(spark.createDataFrame(nodes, saved_tree_nodes(spark, path).schema), path)
    return type(model).load(path)
