"""Packing tokenized documents into sequences of a fixed length with little padding."""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.functions.shipping import ship_by_value
from shelfwise.llm.tables import put_back, saved, set_aside

# Ranks within a length are counted in this many parts, unless its pieces are full.
RANK_PARTS = 64
# Pieces that leave a task together, so that it holds few ids at a time.
PIECES_AT_ONCE = 500
# How byte-level vocabularies cut text before merging bytes.
SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)


def byte_level_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding:
    """The faster tiktoken encoding with the ids of a byte-level BPE tokenizer, for texts without added tokens.

    The tokenizer's merges are numbered in the order of their ids, so the
    vocabulary itself serves as merge ranks.
    """
    added = {token.content for token in tokenizer.get_added_tokens_decoder().values()}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {
        bytes(byte_of[c] for c in word): i for word, i in tokenizer.get_vocab().items() if word not in added
    }
    return tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def token_pieces(
    docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1
) -> DataFrame:
    """Tokenize ``text`` and cut each document into pieces of at most ``length`` ids.

    Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``doc_tokens`` (ids of the whole document) and ``ids`` (packed
    little-endian unsigned 32-bit). Every document ends with ``end_id``, so a
    null or empty text is one piece of one id. All pieces but a document's last
    are full.
    """
    ship_by_value(__name__)

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    tokenizer = Tokenizer.from_file(tokenizer_file)
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    # Broadcast, so that a Python worker builds them once for all its tasks and needs no vocabulary file.
    context = docs.sparkSession.sparkContext
    fast, complete = context.broadcast(byte_level_encoding(tokenizer)), context.broadcast(tokenizer)

    def encode(text: str) -> list[int]:
        if any(token in text for token in added):
            return complete.value.encode(text, add_special_tokens=False).ids
        return fast.value.encode_ordinary(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def pieces() -> pa.RecordBatch:
            kinds = [pa.int64()] * 4 + [pa.binary()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "doc_tokens", "ids"])

        for batch in batches:
            # Texts leave their column one by one, so that a worker never holds a second copy of all of them.
            for key, text in zip(*batch.columns):
                ids = np.array([*encode(text.as_py() or ""), end_id], "<u4")
                for at in range(0, len(ids), length):
                    rows.append((key.as_py(), at, min(length, len(ids) - at), len(ids), ids[at : at + length].tobytes()))
                    if len(rows) >= PIECES_AT_ONCE:
                        yield pieces()
        if rows:
            yield pieces()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def packing_patterns(histogram: dict[int, int], length: int) -> dict[tuple[int, ...], int]:
    """Shortest-pack-first over a length histogram: patterns of lengths, and how many sequences follow each.

    Lengths are placed longest first, each into the emptiest open packs that
    have room. All packs of one pattern are handled at once, so the work depends
    on how many lengths there are, not on how many documents.
    """
    packs: dict[int, Counter] = defaultdict(Counter)
    filled: list[int] = []

    def put(pattern: tuple[int, ...], total: int, count: int) -> None:
        if not count:
            return
        if total not in packs:
            bisect.insort(filled, total)
        packs[total][pattern] += count

    for size in sorted(histogram, reverse=True):
        left = histogram[size]
        while left:
            if not filled or filled[0] + size > length:
                fit = length // size
                put((size,) * fit, fit * size, left // fit)
                if left % fit:
                    put((size,) * (left % fit), left % fit * size, 1)
                break
            total = filled[0]
            pattern, count = packs[total].popitem()
            if not packs[total]:
                del packs[total]
                filled.pop(0)
            fit = min((length - total) // size, max(1, left // count))
            used = min(count, left // fit)
            if used < count:
                put(pattern, total, count - used)
            put(pattern + (size,) * fit, total + fit * size, used)
            left -= used * fit
    return {pattern: count for by_total in packs.values() for pattern, count in by_total.items()}


def pack(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """Give each piece a sequence and an offset there.

    ``pieces`` has ``length`` (1 to ``length``) and any other columns, which are
    kept; ``sequence_id`` and ``offset`` are added. Offsets in a sequence have
    no gaps and start from 0. Sequence ids are unique and run from 0.

    The driver sees one count per length. Pieces of a length are interchangeable,
    so a piece's rank within its length finds its place: ranks are counted in
    parts, which keeps a length that most pieces share from being one task. Full
    pieces, most of a corpus of long documents, have a part per task that wrote
    them, so that parts don't grow with the corpus.
    """
    numbered = saved(set_aside(pieces, "length").withColumn("piece_row", F.monotonically_increasing_id()))
    # The upper bits of a row's number say which task wrote it.
    part = F.when(F.col("length") == length, F.shiftright("piece_row", 33)).otherwise(F.col("piece_row") % RANK_PARTS)
    dealt = numbered.withColumn("rank_part", part)
    counts = dealt.groupBy("length", "rank_part").count().orderBy("length", "rank_part").collect()
    histogram: Counter = Counter()
    before = []
    for size, number, count in counts:
        before.append((size, number, histogram[size]))
        histogram[size] += count
    spark = pieces.sparkSession
    ranks = spark.createDataFrame(before, "length long, rank_part long, rank_before long")
    slots, sequence, placed = [], 0, Counter()
    for pattern, count in sorted(packing_patterns(dict(histogram), length).items(), reverse=True):
        offset = 0
        for size, times in sorted(Counter(pattern).items(), reverse=True):
            slots.append((size, placed[size], placed[size] + times * count, times, sequence, offset))
            placed[size] += times * count
            offset += times * size
        sequence += count
    places = spark.createDataFrame(
        slots, "length long, first_rank long, end_rank long, times long, first_sequence long, first_offset long"
    )
    runs = places.groupBy("length").agg(
        F.array_sort(
            F.collect_list(F.struct("first_rank", "end_rank", "times", "first_sequence", "first_offset"))
        ).alias("runs")
    )
    within = Window.partitionBy("length", "rank_part").orderBy("piece_row")
    rank = F.col("rank_before") + F.row_number().over(within) - 1
    run = F.element_at(F.filter("runs", lambda r: (r.first_rank <= F.col("rank")) & (F.col("rank") < r.end_rank)), 1)
    place = F.col("rank") - F.col("run.first_rank")
    placed_pieces = (
        dealt.join(F.broadcast(ranks), ["length", "rank_part"])
        .withColumn("rank", rank)
        .join(F.broadcast(runs), "length")
        .withColumn("run", run)
        .withColumn("sequence_id", F.col("run.first_sequence") + F.floor(place / F.col("run.times")))
        .withColumn("offset", F.col("run.first_offset") + place % F.col("run.times") * F.col("length"))
    )
    return put_back(placed_pieces, pieces.columns, ("length",), ("sequence_id", "offset"))
