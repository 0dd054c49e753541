"""From raw documents to packed training sequences, in stages that each write a table.

Every stage takes ``(spark, docs, data_dir)`` and returns what the next one
reads; ``run`` applies them all to the table ``documents`` of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm.jobs import default_tokenizer
from shelfwise.llm.line_dedup import drop_shared_lines
from shelfwise.llm.mixing import mix_sources, repeat_copies
from shelfwise.llm.near_duplicates import drop_near_duplicates
from shelfwise.llm.packing import pack, token_pieces
from shelfwise.llm.tables import saved
from shelfwise.llm.toxicity import fit_toxicity, score_toxicity
from shelfwise.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model learned from the table ``labels`` doesn't find toxic."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return score_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share."""
    return drop_shared_lines(docs, min_docs=10).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources come near their target weights."""
    return repeat_copies(mix_sources(docs)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's pieces with their token ids and places in sequences of 2048."""
    return pack(token_pieces(docs, default_tokenizer()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_lines),
    ("near_duplicates", drop_copies),
    ("mixing", mix),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's table is written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir))
    return docs
