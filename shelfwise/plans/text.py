"""Jobs over title text: tokens, stop words, the vocabulary and word-count features."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfwise.functions.text import tokens
from shelfwise.functions.values import trimmed, utc_day
from shelfwise.operators.cleaning import (
    INDEX, LABEL, TITLE, cast_numbers, drop_columns, drop_nulls, keep_classes, rejection_reason,
)
from shelfwise.operators.features import (
    DEFAULT_MIN_DF, DEFAULT_VOCAB_SIZE, FEATURES, WORDS, feature_model, model_terms, rank_terms, term_stats,
    vector_entries, vocabulary, vocabulary_terms,
)
from shelfwise.operators.requests import first_arrivals
from shelfwise.plans import store
from shelfwise.plans.common import clean_sql, clean_table, output_dir, tokens_sql
from shelfwise.operators.cleaning import sample_rows
from shelfwise.plans.corpus import INDEX_COLUMNS
from shelfwise.sources.csv import write_csv
from shelfwise.sources.models import load_model, save_model
from shelfwise.sources.tables import read_table, table_path

# The stored layout of a rating table, given explicitly when the corpus is read.
RATINGS_SCHEMA = StructType(
    [
        StructField("row_index", LongType()),
        StructField("user_id", LongType()),
        StructField("isbn", StringType()),
        StructField("book_title", StringType()),
        StructField("book_author", StringType()),
        StructField("book_rating", StringType()),
        StructField("should_read", StringType()),
    ]
)

FEATURE_STAGES = "feature_stages"


def with_tokens(df: DataFrame, text: str = TITLE, out: str = WORDS) -> DataFrame:
    return df.withColumn(out, tokens(F.col(text)))


def tokenize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per token of every non-null corpus title: ``row_index, pos, token``."""
    rows = read_table(spark, data_dir, "book_ratings").filter(F.col(TITLE).isNotNull())
    return rows.select(INDEX, F.posexplode(tokens(F.col(TITLE))).alias("pos", "token"))


TOKENIZE_TITLES_SQL = f"""
SELECT row_index, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos, unnest(toks) AS token
FROM (SELECT row_index, {tokens_sql('book_title')} AS toks FROM book_ratings WHERE book_title IS NOT NULL) t
"""


def stop_list(spark: SparkSession, data_dir: str, list_name: str = "english") -> DataFrame:
    """Distinct lower-cased words of one stop-word list, as a one-column table ``word``."""
    words = read_table(spark, data_dir, "stop_words").filter(F.col("list_name") == list_name)
    return words.select(F.lower(F.col("word")).alias("word")).distinct()


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title tokens that are not on the English stop list, with their original positions."""
    toks = tokenize_titles(spark, data_dir)
    stops = stop_list(spark, data_dir)
    return toks.join(stops, F.lower(toks["token"]) == stops["word"], "left_anti")


REMOVE_STOP_WORDS_SQL = f"""
SELECT * FROM ({TOKENIZE_TITLES_SQL}) t
WHERE lower(token) NOT IN (SELECT lower(word) FROM stop_words WHERE list_name = 'english')
"""


def corpus_vocabulary(df: DataFrame, min_df: int = DEFAULT_MIN_DF, vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    return vocabulary(with_tokens(df), WORDS, min_df, vocab_size)


def fit_vocabulary(spark: SparkSession, data_dir: str, min_df: int = DEFAULT_MIN_DF,
                   vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """The title vocabulary of the clean corpus: ``term_index, term, tf, df``."""
    return corpus_vocabulary(clean_table(spark, data_dir), min_df, vocab_size)


def vocabulary_sql(min_df: int = DEFAULT_MIN_DF, vocab_size: int = DEFAULT_VOCAB_SIZE, stop_filter: str = "") -> str:
    return f"""
WITH c AS (SELECT row_number() OVER () AS rid, * FROM ({clean_sql('book_ratings')}) x),
t AS (SELECT rid, unnest({tokens_sql('book_title')}) AS term FROM c),
s AS (SELECT term, count(*) AS tf, count(DISTINCT rid) AS df FROM t {stop_filter} GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY tf DESC, term) - 1 AS INTEGER) AS term_index, term,
       CAST(tf AS BIGINT) AS tf, CAST(df AS BIGINT) AS df
FROM s WHERE df >= {min_df} ORDER BY tf DESC, term LIMIT {vocab_size}
"""


FIT_VOCABULARY_SQL = vocabulary_sql()


def prepare_corpus(spark: SparkSession, data_dir: str, min_df: int = DEFAULT_MIN_DF,
                   vocab_size: int = DEFAULT_VOCAB_SIZE, fraction: float = 0.3, seed: int = 100) -> DataFrame:
    """Clean the corpus, export a test sample, fit and save the title feature stages.

    Returns the vocabulary, which is also written as a table. Side outputs:
    the CSV test file (about ``fraction`` of clean rows, no index column) and
    the saved feature stages (tokenizer and word counts).
    """
    raw = spark.read.schema(RATINGS_SCHEMA).parquet(table_path(data_dir, "book_ratings"))
    rows = keep_classes(drop_nulls(cast_numbers(drop_columns(raw, INDEX_COLUMNS))))
    write_csv(sample_rows(rows, fraction, seed), output_dir(spark, data_dir, "test_sample_csv"))
    vocab_path = output_dir(spark, data_dir, "vocabulary")
    corpus_vocabulary(rows, min_df, vocab_size).write.mode("overwrite").parquet(vocab_path)
    vocab = spark.read.parquet(vocab_path)
    store.put(spark, data_dir, FEATURE_STAGES, feature_model(TITLE, vocabulary_terms(vocab)))
    return vocab


PREPARE_CORPUS_SQL = FIT_VOCABULARY_SQL


def feature_stages(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The feature stages saved by :func:`prepare_corpus`, loaded from disk."""
    return store.get(spark, data_dir, FEATURE_STAGES, lambda: prepare_corpus(spark, data_dir))


def saved_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary of the saved feature stages as ``term_index, term`` (at most 10,000 rows)."""
    terms = model_terms(feature_stages(spark, data_dir))
    return spark.createDataFrame(list(enumerate(terms)), "term_index int, term string")


def entries(df: DataFrame, features: str = FEATURES) -> DataFrame:
    """Adds ``_e`` with the vector's ``indices`` and ``values``."""
    return df.withColumn("_e", vector_entries(features))


def exploded_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key row and non-zero vector entry: ``keys..., term_index, count``."""
    e = entries(df)
    pairs = F.explode(F.arrays_zip(F.col("_e.indices").alias("i"), F.col("_e.values").alias("v")))
    return e.select(*keys, pairs.alias("_p")).select(
        *keys, F.col("_p.i").alias("term_index"), F.col("_p.v").cast("bigint").alias("count")
    )


def count_vectorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts of every requested (non-null) title over the saved vocabulary."""
    requests = read_table(spark, data_dir, "title_requests").filter(F.col(TITLE).isNotNull())
    vectors = feature_stages(spark, data_dir).transform(requests)
    return exploded_counts(vectors, ["request_id", "received_at"])


def _vocab_cte() -> str:
    return f"v AS ({FIT_VOCABULARY_SQL})"


COUNT_VECTORIZE_SQL = f"""
WITH {_vocab_cte()},
r AS (SELECT row_number() OVER () AS rid, request_id, received_at, {tokens_sql('book_title')} AS toks
      FROM title_requests WHERE book_title IS NOT NULL),
t AS (SELECT rid, request_id, received_at, unnest(toks) AS term FROM r)
SELECT request_id, received_at, v.term_index, CAST(count(*) AS BIGINT) AS count
FROM t JOIN v ON t.term = v.term
GROUP BY rid, request_id, received_at, v.term_index
"""


def feature_table_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean corpus as a written table of sparse word counts with the label."""
    vectors = entries(feature_stages(spark, data_dir).transform(clean_table(spark, data_dir)))
    table = vectors.select(
        INDEX, LABEL, F.col("_e.indices").alias("term_indices"),
        F.transform(F.col("_e.values"), lambda v: v.cast("bigint")).alias("counts"),
    )
    path = output_dir(spark, data_dir, "feature_table")
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


FEATURE_TABLE_EXPORT_SQL = f"""
WITH {_vocab_cte()},
c AS (SELECT row_number() OVER () AS rid, row_index, should_read, {tokens_sql('book_title')} AS toks
      FROM ({clean_sql('book_ratings')}) x),
t AS (SELECT rid, unnest(toks) AS term FROM c),
k AS (SELECT rid, v.term_index, count(*) AS n FROM t JOIN v ON t.term = v.term GROUP BY rid, v.term_index),
l AS (SELECT rid, list(CAST(term_index AS INTEGER) ORDER BY term_index) AS term_indices,
             list(CAST(n AS BIGINT) ORDER BY term_index) AS counts FROM k GROUP BY rid)
SELECT c.row_index, c.should_read, coalesce(l.term_indices, []::INTEGER[]) AS term_indices,
       coalesce(l.counts, []::BIGINT[]) AS counts
FROM c LEFT JOIN l ON c.rid = l.rid
"""


def filtered_vocabulary(spark: SparkSession, data_dir: str, min_df: int = DEFAULT_MIN_DF,
                        vocab_size: int = DEFAULT_VOCAB_SIZE) -> DataFrame:
    """The vocabulary fitted after removing English stop words from each row's tokens.

    Removing a word from a row's tokens leaves the counts of the other words
    unchanged, so the stop list is applied as an anti join on the exploded
    token statistics before the aggregation.
    """
    stats = term_stats(with_tokens(clean_table(spark, data_dir)), WORDS)
    stops = stop_list(spark, data_dir)
    kept = stats.join(stops, stats["term"] == stops["word"], "left_anti")
    return rank_terms(kept, min_df, vocab_size)


FILTERED_VOCABULARY_SQL = vocabulary_sql(
    stop_filter="WHERE term NOT IN (SELECT lower(word) FROM stop_words WHERE list_name = 'english')"
)


def class_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every token of the clean corpus: rows containing it, per class, and total occurrences."""
    stats = term_stats(with_tokens(clean_table(spark, data_dir)), WORDS, {"_y": F.col(LABEL)})
    first = F.col("first")
    return stats.groupBy("term").agg(
        F.count_if(first).alias("df"),
        F.count_if(first & (F.col("_y") == 1)).alias("df_pos"),
        F.count_if(first & (F.col("_y") == 0)).alias("df_neg"),
        F.count(F.lit(1)).alias("tf"),
    )


CLASS_TERM_COUNTS_SQL = f"""
WITH c AS (SELECT row_number() OVER () AS rid, should_read, {tokens_sql('book_title')} AS toks FROM ({clean_sql('book_ratings')}) x),
t AS (SELECT rid, should_read, unnest(toks) AS term FROM c)
SELECT term, CAST(count(DISTINCT rid) AS BIGINT) AS df,
       CAST(count(DISTINCT rid) FILTER (WHERE should_read = 1) AS BIGINT) AS df_pos,
       CAST(count(DISTINCT rid) FILTER (WHERE should_read = 0) AS BIGINT) AS df_neg,
       CAST(count(*) AS BIGINT) AS tf
FROM t GROUP BY term
"""


def approx_term_frequency(spark: SparkSession, data_dir: str, share: float = 0.00075) -> DataFrame:
    """Heavy title tokens: those holding at least ``share`` of all token occurrences.

    One pass over the corpus: a map-side combined count per token, written as
    a table; the total N and the threshold then come from that small table.
    The counts are exact, which is inside any allowed error.
    """
    stats = term_stats(with_tokens(clean_table(spark, data_dir)), WORDS)
    path = output_dir(spark, data_dir, "token_counts")
    stats.groupBy("term").agg(F.count(F.lit(1)).alias("tf_estimate")).write.mode("overwrite").parquet(path)
    counts = spark.read.parquet(path)
    total = counts.agg(F.sum("tf_estimate").alias("_n"))
    heavy = counts.crossJoin(F.broadcast(total)).filter(F.col("tf_estimate") >= F.col("_n") * share)
    return heavy.select("term", "tf_estimate")


def approx_distinct_terms(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct tokens of clean rows and distinct non-null titles of all rows, in one scan.

    A title goes along with its tokens as a 64-bit hash, so a long one isn't copied for each of them.
    """
    raw = read_table(spark, data_dir, "book_ratings")
    clean_flag = F.col("reason") == "clean"
    title_hash = F.when(F.col(TITLE).isNotNull(), F.xxhash64(TITLE))
    tagged = raw.select(TITLE, title_hash.alias("_title"), rejection_reason().alias("reason"))
    exploded = tagged.select("_title", F.explode_outer(F.when(clean_flag, tokens(F.col(TITLE)))).alias("_tok"))
    return exploded.agg(
        F.approx_count_distinct("_tok", rsd).alias("distinct_terms"),
        F.approx_count_distinct("_title", rsd).alias("distinct_titles"),
    )


def _unknown_share() -> Column:
    share = F.try_divide(F.col("unknown_tokens").cast("double"), F.col("tokens").cast("double"))
    return F.coalesce(share, F.lit(0.0))


def _known_tokens() -> Column:
    """How many tokens of a row with :func:`entries` are in the vocabulary."""
    return F.aggregate(F.col("_e.values"), F.lit(0.0), lambda a, v: a + v).cast("bigint")


def request_vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of first arrival, how much of the requested titles' text the saved vocabulary doesn't know.

    A rising share says that the vocabulary, and the models on it, should be
    fitted anew. Retries and replays count once; requests without a title don't.
    """
    requests = first_arrivals(read_table(spark, data_dir, "title_requests").select("request_id", "received_at", TITLE))
    vectors = entries(feature_stages(spark, data_dir).transform(requests.filter(F.col(TITLE).isNotNull())))
    per_request = vectors.select(
        utc_day("first_received_at").alias("day"), F.size(WORDS).alias("_n"), _known_tokens().alias("_k")
    )
    daily = per_request.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("_n").alias("tokens"),
        F.sum(F.col("_n") - F.col("_k")).alias("unknown_tokens"),
    )
    return daily.withColumn("unknown_share", _unknown_share())


REQUEST_VOCABULARY_DRIFT_SQL = f"""
WITH {_vocab_cte()},
a AS (SELECT request_id, min(received_at) AS received_at, arg_min({{'title': book_title}}, received_at) AS r
      FROM title_requests GROUP BY request_id),
f AS (SELECT request_id, CAST(received_at AS DATE) AS day, {tokens_sql('r.title')} AS toks FROM a WHERE r.title IS NOT NULL),
t AS (SELECT request_id, unnest(toks) AS term FROM f),
k AS (SELECT t.request_id, count(*) AS n, count(v.term) AS known FROM t LEFT JOIN v ON t.term = v.term GROUP BY t.request_id),
d AS (SELECT day, count(*) AS requests, coalesce(sum(k.n), 0) AS tokens, coalesce(sum(k.n - k.known), 0) AS unknown_tokens
      FROM f LEFT JOIN k ON f.request_id = k.request_id GROUP BY day)
SELECT day, CAST(requests AS BIGINT) AS requests, CAST(tokens AS BIGINT) AS tokens,
       CAST(unknown_tokens AS BIGINT) AS unknown_tokens, coalesce(unknown_tokens / nullif(tokens, 0), 0.0) AS unknown_share
FROM d
"""


def request_unknown_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the requested titles' text falls outside the saved vocabulary."""
    requests = read_table(spark, data_dir, "title_requests").filter(F.col(TITLE).isNotNull())
    vectors = entries(feature_stages(spark, data_dir).transform(requests))
    per_row = vectors.select(F.size(WORDS).alias("_n"), _known_tokens().alias("_k"), F.size("_e.indices").alias("_d"))
    totals = per_row.agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.sum(F.col("_n") - F.col("_k")), F.lit(0)).cast("bigint").alias("unknown_tokens"),
        F.count_if(F.col("_d") == 0).alias("empty_vectors"),
    )
    return totals.withColumn("unknown_share", _unknown_share())


REQUEST_UNKNOWN_TOKENS_SQL = f"""
WITH {_vocab_cte()},
r AS (SELECT row_number() OVER () AS rid, {tokens_sql('book_title')} AS toks FROM title_requests WHERE book_title IS NOT NULL),
t AS (SELECT rid, unnest(toks) AS term FROM r),
k AS (SELECT t.rid, count(*) AS n, count(v.term) AS known FROM t LEFT JOIN v ON t.term = v.term GROUP BY t.rid),
agg AS (SELECT count(*) AS requests, coalesce(sum(k.n), 0) AS tokens, coalesce(sum(k.n - k.known), 0) AS unknown_tokens,
               count(*) FILTER (WHERE coalesce(k.known, 0) = 0) AS empty_vectors
        FROM r LEFT JOIN k ON r.rid = k.rid)
SELECT CAST(requests AS BIGINT) AS requests, CAST(tokens AS BIGINT) AS tokens,
       CAST(unknown_tokens AS BIGINT) AS unknown_tokens, CAST(empty_vectors AS BIGINT) AS empty_vectors,
       coalesce(unknown_tokens / nullif(tokens, 0), 0.0) AS unknown_share
FROM agg
"""


def feature_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature stages, save them (overwriting), load them back and count words of clean test rows."""
    vocab = fit_vocabulary(spark, data_dir)
    path = output_dir(spark, data_dir, "feature_stages_roundtrip")
    save_model(feature_model(TITLE, vocabulary_terms(vocab)), path)
    loaded = load_model(path)
    return exploded_counts(loaded.transform(clean_table(spark, data_dir, "test_ratings")), [INDEX])


FEATURE_MODEL_ROUNDTRIP_SQL = f"""
WITH {_vocab_cte()},
c AS (SELECT row_number() OVER () AS rid, row_index, {tokens_sql('book_title')} AS toks FROM ({clean_sql('test_ratings')}) x),
t AS (SELECT rid, row_index, unnest(toks) AS term FROM c)
SELECT row_index, v.term_index, CAST(count(*) AS BIGINT) AS count
FROM t JOIN v ON t.term = v.term GROUP BY rid, row_index, v.term_index
"""


def normalize_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop-word lists as distinct trimmed, lower-cased, non-empty words per list."""
    words = read_table(spark, data_dir, "stop_words")
    norm = words.select("list_name", F.lower(trimmed("word")).alias("word"))
    return norm.filter(F.col("word") != "").distinct()


NORMALIZE_STOP_WORDS_SQL = """
SELECT DISTINCT list_name, lower(trim(word)) AS word FROM stop_words WHERE lower(trim(word)) <> ''
"""
