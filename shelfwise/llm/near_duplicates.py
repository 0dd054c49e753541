"""Near-duplicate documents by SuperMinHash signatures, banding and verification on full shingle sets.

Every text becomes its set of word shingles. Texts with equal sets are one
node from the start. A SuperMinHash signature per node is cut into bands;
nodes that share a band and agree in enough signature slots form loose groups,
which hold all pairs that can be similar enough. Only these groups get their
full sets back, compare them exactly in blocks, and report a spanning forest
of the true links, never all pairs. Union-find over the forest gives the
components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.shipping import ship_by_value
from shelfwise.llm import shingles
from shelfwise.llm.components import connected_components
from shelfwise.llm.shingles import mix, shingle_sets
from shelfwise.llm.tables import put_back, saved, set_aside

# Signature slots (a prime, so that a step through them visits each) and how they form bands.
SLOTS = 127
BAND_ROWS = 5
BANDS = SLOTS // BAND_ROWS
# Nodes compared with each other in one piece of work: twice this many at most.
SIGNATURE_BLOCK = 1024
SET_BLOCK = 256
# Elements signed at once.
_CHUNK = 1 << 16


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    ``docs`` has ``doc_id`` (integer) and ``text``; other columns are ignored.
    Returns ``doc_id``, ``n_shingles``, ``component_id`` (smallest ``doc_id``
    reachable over links, its own included) and ``kept`` (whether that is its
    own), one row per input row.

    Null, empty and blank texts have no shingles, link with nothing and are
    kept. A text shorter than a shingle is one shingle. Repeated rows are in
    one component and all carry ``kept`` if one does. A row with a null
    ``doc_id`` links like any other, never names a component that has other
    ids, and is kept only if no row of its component has an id.

    Two linked texts meet in at least one band with probability
    ``1 - (1 - s**5)**25`` for similarity ``s`` (0.99994 at 0.8, 0.9999996 at
    0.85), and groups of copies have many such links.
    """
    return _grouped(docs, shingle_words, percent).drop("text_key")


def _grouped(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The groups, with ``text_key``, a hash of each row's text."""
    for module in (__name__, shingles.__name__):
        ship_by_value(module)

    @F.pandas_udf("n_shingles long, node binary, signature binary")
    def sign(texts: pd.Series) -> pd.DataFrame:
        rows: list[tuple] = []
        for sets in _chunks(shingle_sets(texts.tolist(), shingle_words)):
            full = [s for s in sets if len(s)]
            signatures = iter(super_min_hash(full) if full else ())
            rows += [(len(s), _node_name(s), next(signatures).tobytes()) if len(s) else (0, None, None) for s in sets]
        return pd.DataFrame(rows, columns=["n_shingles", "node", "signature"])

    signed = saved(
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), sign("text").alias("signed")).select(
            "doc_id", "text_key", "signed.*"
        )
    )
    nodes = saved(
        signed.where("node is not null")
        .groupBy("node")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min("signature").alias("signature"),
            F.min(F.struct("text_key", "doc_id")).alias("source"),
        )
    )
    groups = connected_components(_loose_links(nodes, percent))
    links = _true_links(docs, nodes, groups, shingle_words, percent)
    joined = connected_components(links).withColumnRenamed("component", "root")
    roots = nodes.select("node", "doc_id").join(joined, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = roots.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = saved(roots.join(least, "root").select("node", "component_id"))
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return signed.join(named, "node", "left").select(
        "doc_id",
        "text_key",
        "n_shingles",
        component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Documents without words stay. Rows with a null ``doc_id`` are told apart by
    their text. Of rows equal in ``doc_id`` and text one stays; rows that only
    share a ``doc_id`` are documents of their own.
    """
    key = F.coalesce("doc_id", -F.shiftrightunsigned(F.xxhash64("text"), 1) - 1)
    keyed = set_aside(docs, "doc_id", "text").withColumns({"row_id": key, "text_key": F.xxhash64("text")})
    found = _grouped(keyed.select(F.col("row_id").alias("doc_id"), "text"), shingle_words, percent)
    keep = saved(found.where("kept").select(F.col("doc_id").alias("row_id"), "text_key").distinct())
    kept = keyed.join(keep.hint("merge"), ["row_id", "text_key"], "left_semi").dropDuplicates(["row_id", "text_key"])
    return put_back(kept, docs.columns, ("doc_id", "text"))


def super_min_hash(sets: list[np.ndarray]) -> np.ndarray:
    """A ``SLOTS``-byte signature per non-empty set of 64-bit hashes.

    Each element visits the slots in its own order and offers its rank in that
    order plus a random fraction; a slot keeps the least offer. Once every slot
    of a set holds an offer of some rank, later ranks can't change it, so large
    sets stop after a few. Equal slots estimate Jaccard similarity.
    """
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    x = np.concatenate(sets)
    best = np.full((len(sets), SLOTS), np.iinfo(np.uint64).max, np.uint64)
    slot = (mix(x ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(SLOTS)).astype(np.int64)
    step = 1 + (mix(x ^ np.uint64(0x14057B7EF767814F)) % np.uint64(SLOTS - 1)).astype(np.int64)
    for rank in range(SLOTS):
        offer = (mix(x + np.uint64(rank * 2 + 1)) >> np.uint64(7)) | np.uint64(rank << 57)
        np.minimum.at(best.reshape(-1), owner * SLOTS + slot, offer)
        going = (best.max(axis=1) >> np.uint64(57) > rank)[owner]
        if not going.any():
            break
        x, owner, step = x[going], owner[going], step[going]
        slot = (slot[going] + step) % SLOTS
    return (mix(best) & np.uint64(255)).astype(np.uint8)


def _node_name(elements: np.ndarray) -> bytes:
    return hashlib.blake2b(elements.tobytes(), digest_size=16).digest()


def _chunks(sets: Iterator[np.ndarray]) -> Iterator[list[np.ndarray]]:
    chunk: list[np.ndarray] = []
    size = 0
    for elements in sets:
        chunk.append(elements)
        size += len(elements)
        if size > _CHUNK:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _in_cells(members: DataFrame, key: str, block: int) -> DataFrame:
    """``members`` of groups of two or more, dealt to cells that together hold every pair of a group.

    A group of up to ``block`` is one cell. A larger one is split by hash, and
    every pair of parts is a cell, so no task holds more than two parts.
    """
    sizes = saved(members.groupBy(key).count().where("count > 1"))
    parts = F.ceil(F.col("count") / block).cast("int")
    part = F.pmod(F.xxhash64("node"), parts).cast("int")
    return (
        members.join(sizes, key)
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("cell", F.xxhash64(key, F.least("part", "other"), F.greatest("part", "other")))
        .drop("part", "other", "count", key)
    )


def _per_cell(cells: DataFrame, column: str, forest: Callable[[list[bytes]], list[tuple[int, int]]]) -> DataFrame:
    """The links that ``forest`` finds among the ``column`` values of each cell."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell, names, values = None, [], []
        found: list[tuple[bytes, bytes]] = []

        def close() -> None:
            if len(names) > 1:
                found.extend((names[i], names[j]) for i, j in forest(values))

        for batch in batches:
            for c, node, value in zip(batch["cell"].tolist(), batch["node"].tolist(), batch[column].tolist()):
                if c != cell:
                    close()
                    cell, names, values = c, [], []
                names.append(node)
                values.append(value)
            if found:
                yield pd.DataFrame(found, columns=["a", "b"])
                found = []
        close()
        if found:
            yield pd.DataFrame(found, columns=["a", "b"])

    return (
        cells.select("cell", "node", column)
        .repartition("cell")
        .sortWithinPartitions("cell", "node")
        .mapInPandas(run, "a binary, b binary")
        .distinct()
    )


def _spanning_forest(n: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join whatever ``similar`` joins; ``similar(i, others)`` is a mask over ``others``."""
    left = np.arange(n)
    forest: list[tuple[int, int]] = []
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            i = queue.pop()
            mask = similar(i, left)
            reached = left[mask].tolist()
            left = left[~mask]
            queue.extend(reached)
            forest.extend((i, j) for j in reached)
    return forest


def _loose_links(nodes: DataFrame, percent: int) -> DataFrame:
    """Links between nodes that share a band and whose signatures allow the similarity.

    The least agreement lies four standard deviations below what a pair at the
    threshold is expected to have.
    """
    share = percent / 100
    least = int(SLOTS * (share - 4 * (share * (1 - share) / SLOTS) ** 0.5))

    def forest(values: list[bytes]) -> list[tuple[int, int]]:
        signatures = np.frombuffer(b"".join(values), np.uint8).reshape(-1, SLOTS)
        return _spanning_forest(
            len(values), lambda i, others: (signatures[others] == signatures[i]).sum(axis=1) >= least
        )

    band = F.posexplode(
        F.array(*[F.substring("signature", i * BAND_ROWS + 1, BAND_ROWS) for i in range(BANDS)])
    ).alias("band", "rows")
    bucketed = nodes.select("node", band).select("node", F.xxhash64("band", "rows").alias("bucket"))
    cells = _in_cells(bucketed, "bucket", SIGNATURE_BLOCK).join(nodes.select("node", "signature"), "node")
    return _per_cell(cells, "signature", forest)


def _true_links(docs: DataFrame, nodes: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """A spanning forest of the links inside each loose group, found on full shingle sets."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            known = zip(batch["node"].tolist(), batch["group"].tolist())
            for (node, group), elements in zip(known, shingle_sets(batch["text"].tolist(), width)):
                if _node_name(elements) == node:
                    rows.append((node, group, elements.tobytes()))
                if len(rows) == 1000:
                    yield pd.DataFrame(rows, columns=["node", "group", "elements"])
                    rows = []
            yield pd.DataFrame(rows, columns=["node", "group", "elements"])

    def forest(values: list[bytes]) -> list[tuple[int, int]]:
        parts = [np.frombuffer(v, np.uint64) for v in values]
        sizes = np.array([len(p) for p in parts])
        ids = np.unique(np.concatenate(parts), return_inverse=True)[1]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        marked = np.zeros(int(ids.max()) + 1, np.int64)

        def similar(i: int, others: np.ndarray) -> np.ndarray:
            marked[ids[starts[i] : starts[i + 1]]] = 1
            near = others[100 * np.minimum(sizes[i], sizes[others]) >= percent * np.maximum(sizes[i], sizes[others])]
            shared = np.array([marked[ids[starts[j] : starts[j + 1]]].sum() for j in near], np.int64)
            marked[ids[starts[i] : starts[i + 1]]] = 0
            linked = near[100 * shared >= percent * (sizes[i] + sizes[near] - shared)]
            return np.isin(others, linked, assume_unique=True)

        return _spanning_forest(len(values), similar)

    wanted = saved(
        groups.select("node", F.col("component").alias("group"))
        .join(nodes.select("node", "source.*"), "node")
        .withColumnRenamed("doc_id", "source_id")
    )
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    # The documents in loose groups grow with the corpus, so both sides are dealt by key at every size.
    texts = keyed.join(wanted.hint("merge"), "text_key").where(F.col("doc_id").eqNullSafe(F.col("source_id")))
    full = saved(texts.select("node", "group", "text").mapInPandas(sets, "node binary, group binary, elements binary").dropDuplicates(["node"]))
    return _per_cell(_in_cells(full, "group", SET_BLOCK), "elements", forest)
