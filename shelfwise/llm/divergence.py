"""How the sources of a corpus differ in their words, found by iceberg prefix refinement.

Terms are kept if enough documents of their language hold them. Most distinct
terms of a large corpus are rare, so they are never counted whole: documents
are counted per byte prefix first, prefixes below the threshold are discarded
with every term behind them, and the rest is extended, level by level. Only
terms whose prefixes all survived are counted and shuffled in the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.shipping import ship_by_value
from shelfwise.llm.tables import saved

# Prefix lengths of the levels before complete terms, in bytes.
LEVELS = (4, 8)
# Surviving prefixes are marked in a map of this many bits, whatever the corpus. Two prefixes that share a bit
# only let a rare term live on until complete terms are counted.
MAP_BITS = 1 << 25
# Entries that a task adds up before it hands them on, and bytes of text that it splits at once.
ENTRIES_AT_ONCE = 1_000_000
TEXT_AT_ONCE = 2 << 20
# Rows that leave a task together.
ROWS_AT_ONCE = 100_000
# Sources and terms compared in one piece of work.
SOURCE_BLOCK = 128
TERM_BLOCK = 2000
UNIT = 1_000_000_000

# Lower-cases A-Z and makes every other ASCII character but a-z a space.
_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())


def _bounds(texts: pa.Array) -> np.ndarray:
    """Where each of ``texts`` (large binary) starts in their data, and where the last one ends."""
    return np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Runs of ASCII letters and anything beyond ASCII, with A-Z lower-cased, in ``texts`` (large binary, UTF-8).

    Returns the text and the number of each term found, and the distinct terms in the order of their numbers.
    """
    bounds = _bounds(texts)
    if bounds[0] == bounds[-1]:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), pa.array([], pa.string())
    data = texts.buffers()[2].slice(bounds[0], bounds[-1] - bounds[0]).to_pybytes().translate(_LETTERS)
    letters = np.frombuffer(data, np.uint8)
    bounds = bounds - bounds[0]
    inside = letters != 32
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    # A term ends with its text, even if the next one begins with a letter.
    starts = bounds[:-1][bounds[:-1] < len(letters)]
    begins[starts] = inside[starts]
    text = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(np.flatnonzero(begins), bounds)))
    offsets = np.append(np.flatnonzero(begins[inside]), np.count_nonzero(inside)).astype(np.int32)
    found = pa.Array.from_buffers(pa.string(), len(text), [None, pa.py_buffer(offsets), pa.py_buffer(letters[inside])])
    found = found.dictionary_encode()
    return text, found.indices.to_numpy().astype(np.int64), found.dictionary


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers scrambled so that near ones have nothing in common."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def prefix_hashes(terms: pa.Array, width: int) -> np.ndarray:
    """A 64-bit hash of the first ``width`` bytes of each term."""
    bounds = np.frombuffer(terms.buffers()[1], np.int32)[: len(terms) + 1]
    at = np.arange(-(-width // 8) * 8)
    inside = at < np.minimum(np.diff(bounds), width)[:, None]
    letters = np.zeros(inside.shape, np.uint8)
    letters[inside] = np.frombuffer(terms.buffers()[2], np.uint8)[(bounds[:-1, None] + at)[inside]]
    hashes = np.zeros(len(terms), np.uint64)
    for eight in letters.view("<u8").T:
        hashes = _mixed(hashes ^ eight)
    return hashes


def _held_terms(texts: pa.Array, langs: np.ndarray, groups: np.ndarray, maps: list[tuple[int, bytes]],
                width: int | None = None) -> tuple[np.ndarray, ...]:
    """What each group of ``texts`` holds of the terms whose prefixes are marked in every map, given as (width, bits).

    ``langs`` has a hash of each text's language, ``groups`` its group, which
    is of one language. Returns per entry the group, the term, the number of
    its texts and of its occurrences, and the hash of the language. With
    ``width``, terms that start with the same bytes count as one of them.
    """
    text, term, terms = terms_of(texts)
    if not len(terms):
        return groups[:0], terms, text, text, langs[:0]
    if width:
        _, one_of, alike = np.unique(prefix_hashes(terms, width), return_index=True, return_inverse=True)
        term = one_of[alike][term]
    held, times = np.unique(text * len(terms) + term, return_counts=True)
    text, term = np.divmod(held, len(terms))
    _, first, entry = np.unique(groups[text] * len(terms) + term, return_index=True, return_inverse=True)
    texts_with, occurrences = np.bincount(entry), np.bincount(entry, times).astype(np.int64)
    text, term = text[first], term[first]
    alive = np.ones(len(first), bool)
    for length, bits in maps:
        slot = _mixed(prefix_hashes(terms, length)[term] ^ langs[text]) % np.uint64(MAP_BITS)
        alive &= (np.frombuffer(bits, np.uint8)[slot >> np.uint64(3)] >> (slot & np.uint64(7)) & 1).astype(bool)
    text, term = text[alive], term[alive]
    return groups[text], terms.take(pa.array(term)), texts_with[alive], occurrences[alive], langs[text]


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches cut between documents into pieces of about TEXT_AT_ONCE; their ``text`` becomes large binary."""
    for batch in batches:
        if batch.num_rows:
            batch = batch.set_column(batch.num_columns - 1, "text", batch.column("text").cast(pa.large_binary()))
            bounds = _bounds(batch.column("text"))
            at = 0
            while at < batch.num_rows:
                end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + TEXT_AT_ONCE, side="right")) - 1)
                yield batch.slice(at, end - at)
                at = end


def _added_up(tables: Iterable[pa.Table], keys: list[str]) -> Iterator[pa.Table]:
    """The tables with the other columns of equal ``keys`` added up, as far as ENTRIES_AT_ONCE allows."""
    held: list[pa.Table] = []

    def total() -> pa.Table:
        table = pa.concat_tables(held)
        sums = [c for c in table.column_names if c not in keys]
        added = table.group_by(keys, use_threads=False).aggregate([(c, "sum") for c in sums])
        return added.select([*keys, *[f"{c}_sum" for c in sums]]).rename_columns([*keys, *sums])

    for table in tables:
        held.append(table)
        if sum(t.num_rows for t in held) > ENTRIES_AT_ONCE:
            held = [total()]
            if held[0].num_rows > ENTRIES_AT_ONCE // 2:
                yield held.pop()
    if held:
        yield total()


def _lang_hashes(langs: list[str]) -> np.ndarray:
    known = {lang: xxhash.xxh64_intdigest(lang.encode()) for lang in set(langs)}
    return np.array([known[lang] for lang in langs], np.uint64)


def _surviving_prefixes(docs: DataFrame, width: int, maps: list[tuple[int, bytes]], min_docs: int) -> bytes:
    """The map of prefixes of ``width`` bytes that ``min_docs`` documents of a language hold."""
    shared = docs.sparkSession.sparkContext.broadcast(maps)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for piece in _slices(batches):
            langs = _lang_hashes(piece.column("lang").to_pylist())
            groups = np.unique(langs, return_inverse=True)[1]
            _, terms, held_by, _, langs = _held_terms(piece.column("text"), langs, groups, shared.value, width)
            if len(terms):
                yield pa.table({"prefix": _mixed(prefix_hashes(terms, width) ^ langs).view(np.int64), "docs": held_by})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _added_up(prefixes(batches), ["prefix"]):
            yield from table.to_batches(ROWS_AT_ONCE)

    counted = docs.select("lang", "text").mapInArrow(count, "prefix long, docs long")
    kept = counted.groupBy("prefix").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    # Spark's bitmaps number their bits from 1.
    slot = F.pmod("prefix", F.lit(MAP_BITS)) + 1
    parts = kept.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")
    )
    marks = bytearray(MAP_BITS // 8)
    for bucket, bits in parts.collect():
        marks[(bucket - 1) * len(bits) : bucket * len(bits)] = bits
    return bytes(marks)


def iceberg_counts(docs: DataFrame, min_docs: int = 10, levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """Occurrences of the frequent terms of each language, per source.

    ``docs`` has ``lang``, ``source`` and ``text``, none of them null. A term is
    kept in a language if at least ``min_docs`` of its documents hold it.
    Returns ``lang, source, term, count`` for counts above 0.
    """
    ship_by_value(__name__)
    maps: list[tuple[int, bytes]] = []
    for width in levels:
        maps.append((width, _surviving_prefixes(docs, width, maps, min_docs)))
    shared = docs.sparkSession.sparkContext.broadcast(maps)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[tuple[str, str], int] = {}

        def terms() -> Iterator[pa.Table]:
            for piece in _slices(batches):
                langs, sources = piece.column("lang").to_pylist(), piece.column("source").to_pylist()
                groups = np.array([numbers.setdefault(group, len(numbers)) for group in zip(langs, sources)])
                held = _held_terms(piece.column("text"), _lang_hashes(langs), groups, shared.value)
                yield pa.table(dict(zip(("group", "term", "docs", "count"), held)))

        for table in _added_up(terms(), ["group", "term"]):
            group = table.column("group")
            names = [pa.array(part, pa.string()).take(group.combine_chunks()) for part in zip(*numbers)]
            found = pa.table([*names, *table.columns[1:]], ["lang", "source", "term", "docs", "count"])
            yield from found.to_batches(ROWS_AT_ONCE)

    counted = saved(
        docs.select("lang", "source", "text")
        .mapInArrow(count, "lang string, source string, term string, docs long, count long")
        .groupBy("lang", "source", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"))
    )
    frequent = counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
    return counted.drop("docs").join(frequent.drop("docs"), ["lang", "term"]).select("lang", "source", "term", "count")


def _share(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(UNIT * (count + 2) / (total + 2 * terms))``; null without terms."""
    return 1 + F.call_function("div", (count + 2).cast("decimal(20,0)") * UNIT, F.nullif(total + 2 * terms, F.lit(0)))


def _divergence(p: Column, q: Column) -> Column:
    """``floor((p - q)**2 / (p + q))``, in whole numbers; shares stay below the root of the largest long."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Which sources of a language use other words, and which words set each source apart.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls count as empty strings
    and other columns are ignored. Each row is a document. Every source of a
    language is compared by smoothed shares of the language's kept terms, in
    billionths and whole numbers throughout.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has every
    other source of the language as ``item``, most different first. Part
    ``term`` has up to ``top_terms`` terms that the source uses more than its
    language does. Ties go by ``item``. A language without kept terms has pairs
    of value 0 and no terms; an empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = saved(iceberg_counts(docs, min_docs))
    terms = saved(
        counts.groupBy("lang", "term").agg(F.sum("count").alias("in_lang"))
        .withColumn("term_id", F.monotonically_increasing_id())
    )
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = saved(
        docs.select("lang", "source").distinct()
        .join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"])
        .withColumn("absent", _share(F.lit(0), F.col("total"), F.col("terms")))
        .withColumn("group_id", F.monotonically_increasing_id())
    )
    shares = saved(
        counts.join(groups, ["lang", "source"]).join(terms, ["lang", "term"])
        .withColumn("p", _share(F.col("count"), F.col("total"), F.col("terms")))
        .withColumn("q", _share(F.col("in_lang"), F.col("lang_total"), F.col("terms")))
        .select("lang", "source", "term", "group_id", "term_id", "p", "q")
    )
    distinctive = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), _divergence(F.col("p"), F.col("q")).alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [
        part.select("lang", "source", F.lit(name).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
        for name, part in (("pair", _pairs(groups, shares)), ("term", distinctive))
    ]
    return ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms))


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """The divergence of every two sources of a language over all its kept terms: ``lang, source, item, value``.

    Sources are dealt to blocks and terms to parts, so that a task compares two
    blocks over one part, whatever a language or a source holds.
    """
    many = groups.groupBy("lang").agg(
        F.ceil(F.count("*") / SOURCE_BLOCK).alias("blocks"), F.ceil(F.max("terms") / TERM_BLOCK).alias("parts")
    )
    dealt = saved(
        groups.join(many, "lang")
        .withColumn("block", F.pmod(F.xxhash64("source"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("lang", "group_id", "absent", "block", "parts",
                F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"))
    )
    cell = ["lang", "a", "b", "part"]
    members = dealt.where("parts > 0").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    held = (
        shares.select("group_id", "term_id", "p").join(dealt.drop("absent", "block"), "group_id")
        .select("group_id", "term_id", "p", "lang", "a", "b", F.pmod(F.xxhash64("term_id"), "parts").alias("part"))
    )
    # Both sides come from one table, so one of them gets columns of its own.
    held = held.toDF(*held.columns)

    def compare(key: tuple, held: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        ids = np.sort(members["group_id"].to_numpy())
        members = members.set_index("group_id").loc[ids]
        names, row = np.unique(held["term_id"].to_numpy(), return_inverse=True)
        p = np.tile(members["absent"].to_numpy(), (len(names), 1))
        p[row, np.searchsorted(ids, held["group_id"].to_numpy())] = held["p"].to_numpy()
        _, a, b, _ = key
        block = members["block"].to_numpy()
        found = []
        for i in np.flatnonzero(block == a):
            others = np.flatnonzero((block == b) & ((ids > ids[i]) if a == b else True))
            mine = p[:, [i]]
            value = ((mine - p[:, others]) ** 2 // (mine + p[:, others])).sum(axis=0)
            found.append(pd.DataFrame({"x": ids[i], "y": ids[others], "value": value, "seen": len(names)}))
        return pd.concat(found) if found else pd.DataFrame({"x": [], "y": [], "value": [], "seen": []}, dtype="int64")

    compared = (
        held.groupBy(*cell).cogroup(members.groupBy(*cell))
        .applyInPandas(compare, "x long, y long, value long, seen long")
        .groupBy("x", "y").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))
    )
    both = compared.union(compared.select("y", "x", "value", "seen"))
    one, other = groups.alias("one"), groups.alias("other")
    # Terms that neither source of a pair's blocks holds differ by their smoothed shares alone.
    unseen = F.col("terms") - F.coalesce("seen", F.lit(0))
    return (
        one.join(other, "lang").where("one.group_id <> other.group_id")
        .select(
            "lang", F.col("one.source").alias("source"), F.col("other.source").alias("item"),
            F.col("one.group_id").alias("x"), F.col("other.group_id").alias("y"), F.col("one.terms").alias("terms"),
            _divergence(F.col("one.absent"), F.col("other.absent")).alias("each"),
        )
        .join(both, ["x", "y"], "left")
        .withColumn("value", F.coalesce("value", F.lit(0)) + F.coalesce(unseen * F.col("each"), F.lit(0)))
        .select("lang", "source", "item", "value")
    )
