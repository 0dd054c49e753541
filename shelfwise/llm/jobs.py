"""Corpus jobs over a folder of tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.divergence import source_divergence
from shelfwise.llm.exact_top_k import exact_top_k
from shelfwise.llm.fill_in_middle import fill_in_middle, restore_text
from shelfwise.llm.language import fit_language, identify_language
from shelfwise.llm.licenses import scan_licenses
from shelfwise.llm.line_dedup import drop_shared_lines
from shelfwise.llm.main_text import extract_main_text, fit_page_model
from shelfwise.llm.mixing import mix_sources
from shelfwise.llm.near_duplicates import near_duplicates
from shelfwise.llm.packing import pack, token_pieces
from shelfwise.llm.page_examples import example_pages
from shelfwise.llm.quality import fit_quality, score_quality
from shelfwise.llm.tables import crc32_remainder
from shelfwise.llm.toxicity import fit_toxicity, score_toxicity
from shelfwise.llm.tree_search import nearest_neighbours
from shelfwise.sources.tables import read_table


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning."""
    held_out = F.coalesce(crc32_remainder(F.col("doc_id"), 5) == 0, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share, as line counts and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs, min_docs=10).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their three-word shingles, and which document to keep."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates(docs, shingle_words=3, percent=85)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, with a checksum of its ids."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = token_pieces(docs, default_tokenizer()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding, found through a k-means tree."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def highest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth embedding with the others, exactly."""
    return exact_top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which licences each document mentions or quotes, and where the first and last phrase stand."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    starts = F.col("licenses.phrases.start")
    named = F.array_distinct("licenses.phrases.label")
    quoted = F.array_distinct(F.concat("licenses.phrases.label", "licenses.spans.label"))
    covered = F.array_max("licenses.spans.covered")
    return scan_licenses(docs).select(
        "doc_id",
        "licenses.n_words",
        F.size(starts).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(named), ",").alias("base_labels"),
        F.array_join(F.array_sort(quoted), ",").alias("labels"),
        F.when(F.size(starts) > 0, 1.0).otherwise(F.coalesce(covered, F.lit(0.0))).alias("score"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a third of the ids is held out from learning."""
    held_out = F.coalesce(crc32_remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return score_quality(docs, fit_quality(docs, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= 0.5).cast("int").alias("predicted"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth of the ids is held out from learning."""
    held_out = F.coalesce(crc32_remainder(F.col("doc_id"), 5) == 0, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit_language(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language.code").alias("lang_pred"),
        F.col("language.score").alias("score"),
    )


def source_vocabulary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words set a source apart."""
    return source_divergence(read_table(spark, data_dir, "documents"), min_docs=10, top_terms=10)


def middles_to_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged to learn filling in its middle, as digests of the result and of the text restored."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return restore_text(fill_in_middle(docs)).select(
        "doc_id",
        F.col("fim.n_lines").alias("n"),
        "fim.form",
        "fim.prefix_chars",
        "fim.middle_chars",
        F.col("fim.sha256").alias("output_sha256"),
        F.col("original.sha256").alias("restored_sha256"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without menus, adverts, comments and whatever else surrounds it."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_page_model(example_pages())).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")
    )
