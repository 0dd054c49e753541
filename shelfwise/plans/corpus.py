"""Jobs over the labelled corpus: projections, cleaning, quarantine, sampling and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.hashing import is_held_out
from shelfwise.functions.text import title_key
from shelfwise.operators.cleaning import (
    CLEAN, INDEX, LABEL, REJECT_REASONS, TITLE, cast_numbers, drop_columns, drop_nulls,
    filter_label, sample_rows, tag_rows, union_classes,
)
from shelfwise.plans.common import clean_sql, clean_table, output_dir, parsed_sql
from shelfwise.sources.csv import read_csv, write_csv
from shelfwise.sources.tables import read_table

# The export's index column, and the name a pandas export gives an unnamed index.
INDEX_COLUMNS = (INDEX, "_c0")


def drop_index_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus without its index column; absent names in the drop list are ignored."""
    return drop_columns(read_table(spark, data_dir, "book_ratings"), INDEX_COLUMNS)


DROP_INDEX_COLUMN_SQL = "SELECT user_id, isbn, book_title, book_author, book_rating, should_read FROM book_ratings"


def project_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the title column of the scoring requests, every row kept as it is."""
    return read_table(spark, data_dir, "title_requests").select(TITLE)


PROJECT_TITLES_SQL = "SELECT book_title FROM title_requests"


def cast_rating_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with rating and label text read as numbers (null when unreadable)."""
    return cast_numbers(read_table(spark, data_dir, "book_ratings"))


CAST_RATING_LABEL_SQL = parsed_sql("book_ratings")


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows with no null or NaN in any column once rating and label are numbers."""
    return drop_nulls(cast_numbers(read_table(spark, data_dir, "book_ratings")))


DROP_NULL_ROWS_SQL = (
    f"SELECT * FROM ({parsed_sql('book_ratings')}) p WHERE row_index IS NOT NULL AND user_id IS NOT NULL "
    "AND isbn IS NOT NULL AND book_title IS NOT NULL AND book_author IS NOT NULL "
    "AND book_rating IS NOT NULL AND should_read IS NOT NULL AND NOT isnan(book_rating) AND NOT isnan(should_read)"
)


def filter_label_class(spark: SparkSession, data_dir: str, value: float = 1) -> DataFrame:
    """Corpus rows of one label class (class 1 unless told otherwise)."""
    return filter_label(cast_numbers(read_table(spark, data_dir, "book_ratings")), value)


FILTER_LABEL_CLASS_SQL = f"SELECT * FROM ({parsed_sql('book_ratings')}) p WHERE should_read = 1"


def union_label_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean positive rows followed by clean negative rows, repeats kept."""
    return union_classes(drop_nulls(cast_numbers(read_table(spark, data_dir, "book_ratings"))))


UNION_LABEL_CLASSES_SQL = clean_sql("book_ratings")


def sample_test_rows(spark: SparkSession, data_dir: str, fraction: float = 0.3, seed: int = 100) -> DataFrame:
    """A seeded sample of about ``fraction`` of the clean rows, each copy drawn on its own."""
    return sample_rows(clean_table(spark, data_dir), fraction, seed)


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean corpus, written as a table, with every rejected row quarantined by reason.

    One scan tags each row with its first failing check and one write stores
    all rows partitioned by that reason: ``reason=clean`` is the clean table,
    the other partitions are the quarantine.
    """
    path = output_dir(spark, data_dir, "corpus_by_reason")
    tag_rows(read_table(spark, data_dir, "book_ratings")).write.mode("overwrite").partitionBy("reason").parquet(path)
    return spark.read.parquet(path).filter(F.col("reason") == CLEAN).drop("reason")


CLEAN_CORPUS_SQL = clean_sql("book_ratings")


def quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows written by :func:`clean_corpus`, with their reason."""
    path = output_dir(spark, data_dir, "corpus_by_reason")
    return spark.read.parquet(path).filter(F.col("reason") != CLEAN)


def rejected_row_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows rejected by cleaning per first failing reason; all five reasons, zero when none."""
    tagged = tag_rows(read_table(spark, data_dir, "book_ratings"))
    counts = tagged.agg(*[F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS])
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(r).alias("reason"), F.col(r).alias("rows")) for r in REJECT_REASONS]))
    )


REJECTED_ROW_REASONS_SQL = f"""
WITH p AS ({parsed_sql('book_ratings')}),
r AS (
  SELECT CASE WHEN book_title IS NULL THEN 'null_title'
              WHEN book_author IS NULL THEN 'null_author'
              WHEN book_rating IS NULL THEN 'bad_rating'
              WHEN should_read IS NULL THEN 'bad_label'
              WHEN should_read NOT IN (0, 1) THEN 'label_out_of_range'
              ELSE 'clean' END AS reason
  FROM p),
reasons(reason) AS (VALUES ('null_title'), ('null_author'), ('bad_rating'), ('bad_label'), ('label_out_of_range'))
SELECT reasons.reason, CAST(count(r.reason) AS BIGINT) AS rows
FROM reasons LEFT JOIN r ON r.reason = reasons.reason
GROUP BY reasons.reason
"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean row's side, ``'test'`` or ``'train'``, from a stable hash of its title."""
    rows = clean_table(spark, data_dir)
    side = F.when(is_held_out(F.col(TITLE)), F.lit("test")).otherwise(F.lit("train"))
    return rows.select(INDEX, side.alias("side"))


HOLDOUT_SPLIT_SQL = f"""
SELECT row_index,
       CASE WHEN ('0x' || substr(md5('100:' || book_title), 1, 8))::BIGINT % 100 < 30 THEN 'test' ELSE 'train' END AS side
FROM ({clean_sql('book_ratings')}) c
"""


def test_train_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many clean test rows and titles also occur, by exact title, in the clean corpus.

    Both sides are reduced to distinct titles (with row counts on the test
    side) before the join, so a hot title costs one row, not a skewed key.
    """
    corpus_titles = clean_table(spark, data_dir).select(TITLE).distinct().withColumn("_in", F.lit(True))
    test_titles = clean_table(spark, data_dir, "test_ratings").groupBy(TITLE).agg(F.count(F.lit(1)).alias("_rows"))
    joined = test_titles.join(corpus_titles, TITLE, "left")
    hit = F.col("_in").isNotNull()
    return joined.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("test_rows"),
        F.coalesce(F.sum(F.when(hit, F.col("_rows"))), F.lit(0)).cast("bigint").alias("overlapping_rows"),
        F.count(F.lit(1)).alias("test_titles"),
        F.count_if(hit).alias("overlapping_titles"),
    )


TEST_TRAIN_OVERLAP_SQL = f"""
WITH c AS ({clean_sql('book_ratings')}), t AS ({clean_sql('test_ratings')}),
ct AS (SELECT DISTINCT book_title FROM c)
SELECT CAST(count(*) AS BIGINT) AS test_rows,
       CAST(count(*) FILTER (WHERE book_title IN (SELECT book_title FROM ct)) AS BIGINT) AS overlapping_rows,
       CAST(count(DISTINCT book_title) AS BIGINT) AS test_titles,
       CAST(count(DISTINCT book_title) FILTER (WHERE book_title IN (SELECT book_title FROM ct)) AS BIGINT) AS overlapping_titles
FROM t
"""


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows per label class in the corpus and the test file, with each class's share."""
    parts = []
    for table in ("book_ratings", "test_ratings"):
        counts = clean_table(spark, data_dir, table).agg(
            F.count_if(F.col(LABEL) == 0).alias("n0"), F.count_if(F.col(LABEL) == 1).alias("n1")
        )
        total = F.col("n0") + F.col("n1")
        parts.append(
            counts.select(
                F.inline(
                    F.array(
                        *[
                            F.struct(
                                F.lit(table).alias("table_name"), F.lit(float(v)).alias("label"),
                                F.col(f"n{v}").alias("rows"),
                                F.coalesce(F.try_divide(F.col(f"n{v}").cast("double"), total), F.lit(0.0)).alias("share"),
                            )
                            for v in (0, 1)
                        ]
                    )
                )
            )
        )
    return parts[0].unionByName(parts[1])


LABEL_BALANCE_SQL = f"""
WITH c AS (SELECT 'book_ratings' AS table_name, should_read FROM ({clean_sql('book_ratings')}) a
           UNION ALL SELECT 'test_ratings', should_read FROM ({clean_sql('test_ratings')}) b),
cells AS (SELECT * FROM (VALUES ('book_ratings'), ('test_ratings')) t(table_name), (VALUES (0.0), (1.0)) l(label)),
n AS (SELECT cells.table_name, cells.label, count(c.should_read) AS rows
      FROM cells LEFT JOIN c ON c.table_name = cells.table_name AND c.should_read = cells.label
      GROUP BY cells.table_name, cells.label)
SELECT table_name, label, CAST(rows AS BIGINT) AS rows,
       coalesce(rows / nullif(sum(rows) OVER (PARTITION BY table_name), 0), 0.0) AS share
FROM n
"""


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of corpus rows equal in every column (null equal to null), with their size."""
    raw = read_table(spark, data_dir, "book_ratings")
    groups = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    return groups.filter(F.col("copies") >= 2).select(INDEX, "copies")


EXACT_DUPLICATE_ROWS_SQL = """
SELECT row_index, CAST(count(*) AS BIGINT) AS copies
FROM book_ratings
GROUP BY row_index, user_id, isbn, book_title, book_author, book_rating, should_read
HAVING count(*) >= 2
"""


def conflicting_title_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title keys (trimmed, lower-cased) that carry both labels in the clean corpus."""
    rows = clean_table(spark, data_dir).select(title_key(F.col(TITLE)).alias("title_key"), LABEL)
    counts = rows.groupBy("title_key").agg(
        F.count_if(F.col(LABEL) == 1).alias("pos_rows"), F.count_if(F.col(LABEL) == 0).alias("neg_rows")
    )
    return counts.filter((F.col("pos_rows") > 0) & (F.col("neg_rows") > 0))


CONFLICTING_TITLE_LABELS_SQL = f"""
SELECT lower(trim(book_title)) AS title_key,
       CAST(count(*) FILTER (WHERE should_read = 1) AS BIGINT) AS pos_rows,
       CAST(count(*) FILTER (WHERE should_read = 0) AS BIGINT) AS neg_rows
FROM ({clean_sql('book_ratings')}) c
GROUP BY 1
HAVING count(*) FILTER (WHERE should_read = 1) > 0 AND count(*) FILTER (WHERE should_read = 0) > 0
"""


def corpus_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw corpus written as CSV files with a header and read back with its own schema."""
    raw = read_table(spark, data_dir, "book_ratings")
    path = output_dir(spark, data_dir, "corpus_csv")
    write_csv(raw, path)
    return read_csv(spark, path, raw.schema)


CORPUS_CSV_ROUNDTRIP_SQL = "SELECT * FROM book_ratings"
