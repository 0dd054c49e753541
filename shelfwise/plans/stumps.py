"""Exact one-split trees on term presence over the saved vocabulary.

``rf_stump_split`` is the single split a one-tree, depth-1 forest without
bootstrap would choose by Gini gain; ``gbt_stump_pair`` is the first two
depth-1 trees of boosting with logistic loss (variance gain). Both are built
from per-term row counts, so they serve as exact checks of the model code.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import LABEL
from shelfwise.operators.features import WORDS, term_stats
from shelfwise.operators.stumps import best_row, gini_split, variance, weighted_moments
from shelfwise.plans.common import clean_sql, clean_table, tokens_sql
from shelfwise.plans.text import FIT_VOCABULARY_SQL, saved_vocabulary, with_tokens

STUMP_COLUMNS = ["term_index", "term", "gain", "n_with", "n_without", "pos_with", "pos_without",
                 "prediction_with", "prediction_without"]


def _null_if_empty(spark: SparkSession, best: DataFrame, columns: list[str]) -> DataFrame:
    """``best`` (at most one row), or one row of nulls when it is empty."""
    return spark.range(1).join(best, F.lit(True), "left").select(*columns)


def rf_stump_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary term whose presence best separates the classes by Gini gain."""
    rows = with_tokens(clean_table(spark, data_dir))
    stats = term_stats(rows, WORDS, {"_y": F.col(LABEL)}).filter("first")
    per_term = stats.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_with"), F.count_if(F.col("_y") == 1).alias("pos_with")
    )
    per_term = per_term.join(F.broadcast(saved_vocabulary(spark, data_dir)), "term")
    totals = rows.agg(F.count(F.lit(1)).alias("_n_all"), F.count_if(F.col(LABEL) == 1).alias("_pos_all"))
    split = gini_split(per_term.crossJoin(totals), F.col("_n_all"), F.col("_pos_all"))
    best = best_row(split.filter(F.col("gain") > 0))
    return _null_if_empty(spark, best, STUMP_COLUMNS)


_PRESENCE_SQL = f"""
v AS ({FIT_VOCABULARY_SQL}),
c AS (SELECT row_number() OVER () AS rid, should_read, {tokens_sql('book_title')} AS toks FROM ({clean_sql('book_ratings')}) x),
p AS (SELECT DISTINCT rid, should_read, unnest(toks) AS term FROM c),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE should_read = 1) AS pos FROM c)
"""

RF_STUMP_SPLIT_SQL = f"""
WITH {_PRESENCE_SQL},
s AS (SELECT v.term_index, v.term, count(*) AS n_with, count(*) FILTER (WHERE p.should_read = 1) AS pos_with
      FROM p JOIN v ON p.term = v.term GROUP BY v.term_index, v.term),
g AS (SELECT s.*, tot.n - n_with AS n_without, tot.pos - pos_with AS pos_without, tot.n, tot.pos FROM s, tot),
h AS (SELECT *, (1 - (1 - pos / n) * (1 - pos / n) - (pos / n) * (pos / n))
               - n_with / n * (1 - (1 - pos_with / n_with) * (1 - pos_with / n_with) - (pos_with / n_with) * (pos_with / n_with))
               - n_without / n * (1 - (1 - pos_without / n_without) * (1 - pos_without / n_without) - (pos_without / n_without) * (pos_without / n_without)) AS gain
      FROM g WHERE n_with > 0 AND n_without > 0),
b AS (SELECT * FROM h WHERE gain > 0 ORDER BY gain DESC, term_index LIMIT 1)
SELECT b.term_index, b.term, b.gain, CAST(b.n_with AS BIGINT) AS n_with, CAST(b.n_without AS BIGINT) AS n_without,
       CAST(b.pos_with AS BIGINT) AS pos_with, CAST(b.pos_without AS BIGINT) AS pos_without,
       CASE WHEN b.pos_with / b.n_with > 0.5 THEN 1.0 ELSE 0.0 END AS prediction_with,
       CASE WHEN b.pos_without / b.n_without > 0.5 THEN 1.0 ELSE 0.0 END AS prediction_without
FROM (SELECT 1) one LEFT JOIN b ON TRUE
"""


def _variance_split(per_term: DataFrame, totals: DataFrame, values: list[float], tree_id: int, weight: float) -> DataFrame:
    """Best variance-gain split of a target taking ``values[k]`` on rows of cell ``k``.

    ``per_term`` has ``term_index, term, c0..c3`` (rows of each cell that
    contain the term); ``totals`` has ``t0..t3``.
    """
    cells = range(len(values))
    n_w, s_w, q_w = weighted_moments([F.col(f"c{k}") for k in cells], values)
    n_a, s_a, q_a = weighted_moments([F.col(f"t{k}") for k in cells], values)
    n_o, s_o, q_o = n_a - n_w, s_a - s_w, q_a - q_w
    j = per_term.crossJoin(totals).select(
        "term_index", "term", n_w.alias("n_w"), s_w.alias("s_w"), q_w.alias("q_w"),
        n_o.alias("n_o"), s_o.alias("s_o"), q_o.alias("q_o"), n_a.alias("n_a"), s_a.alias("s_a"), q_a.alias("q_a"),
    ).filter((F.col("n_w") > 0) & (F.col("n_o") > 0))
    gain = (
        variance(F.col("n_a"), F.col("s_a"), F.col("q_a"))
        - F.col("n_w") / F.col("n_a") * variance(F.col("n_w"), F.col("s_w"), F.col("q_w"))
        - F.col("n_o") / F.col("n_a") * variance(F.col("n_o"), F.col("s_o"), F.col("q_o"))
    )
    scored = j.select(
        F.lit(tree_id).alias("tree_id"), "term_index", "term", F.lit(weight).alias("weight"), gain.alias("gain"),
        (F.col("s_w") / F.col("n_w")).alias("value_with"), (F.col("s_o") / F.col("n_o")).alias("value_without"),
    )
    return best_row(scored)


def gbt_stump_pair(spark: SparkSession, data_dir: str, step_size: float = 0.1) -> DataFrame:
    """The first two depth-1 boosted trees on term presence: terms, gains and leaf values.

    Tree 0 fits y = 2*label - 1; tree 1 fits 4y / (1 + exp(2yF)) with F the
    row's tree-0 leaf. The target takes one value per (label, side of the
    tree-0 split) cell, so both trees need only per-term cell counts.
    """
    vocab = F.broadcast(saved_vocabulary(spark, data_dir))
    rows = with_tokens(clean_table(spark, data_dir)).withColumn("_y", F.col(LABEL) * 2 - 1)

    def cell_counts(cell_of, k: int) -> tuple[DataFrame, DataFrame]:
        stats = term_stats(rows.withColumn("_cell", cell_of), WORDS, {"_cell": F.col("_cell")}).filter("first")
        per_term = stats.groupBy("term").agg(*[F.count_if(F.col("_cell") == i).alias(f"c{i}") for i in range(k)])
        per_term = per_term.join(vocab, "term")
        totals = rows.withColumn("_cell", cell_of).agg(*[F.count_if(F.col("_cell") == i).alias(f"t{i}") for i in range(k)])
        return per_term, totals

    # Tree 0: cells are y = +1 and y = -1.
    per_term, totals = cell_counts(F.when(F.col("_y") > 0, 0).otherwise(1), 2)
    tree0 = _variance_split(per_term, totals, [1.0, -1.0], 0, 1.0)
    first = tree0.collect()
    # One row at most, kept so that the result doesn't compute the tree again.
    tree0 = spark.createDataFrame(first, tree0.schema)
    if not first:
        return tree0
    t0 = first[0]

    # Tree 1: cells are (y, contains tree-0 term); F is the tree-0 leaf value.
    has0 = F.array_contains(F.col(WORDS), t0.term)
    cell = F.when(F.col("_y") > 0, 0).otherwise(1) + F.when(has0, 0).otherwise(2)
    values = []
    for side_f in (t0.value_with, t0.value_without):
        for y in (1.0, -1.0):
            values.append(4 * y / (1 + math.exp(2 * y * side_f)))
    per_term, totals = cell_counts(cell, 4)
    tree1 = _variance_split(per_term, totals, values, 1, step_size)
    return tree0.unionByName(tree1)


def _variance_gain_sql(n: str, s: str, q: str) -> str:
    return f"({q} / {n} - ({s} / {n}) * ({s} / {n}))"


GBT_STUMP_PAIR_SQL = f"""
WITH {_PRESENCE_SQL},
pv AS (SELECT p.rid, p.should_read, v.term_index, v.term FROM p JOIN v ON p.term = v.term),
s0 AS (SELECT term_index, term, count(*) FILTER (WHERE should_read = 1) AS c0,
              count(*) FILTER (WHERE should_read = 0) AS c1 FROM pv GROUP BY term_index, term),
a0 AS (SELECT count(*) FILTER (WHERE should_read = 1) AS t0, count(*) FILTER (WHERE should_read = 0) AS t1 FROM c),
m0 AS (SELECT term_index, term, c0 + c1 AS n_w, c0 * 1.0 + c1 * -1.0 AS s_w, c0 * 1.0 + c1 * 1.0 AS q_w,
              t0 + t1 AS n_a, t0 * 1.0 + t1 * -1.0 AS s_a, t0 * 1.0 + t1 * 1.0 AS q_a FROM s0, a0),
g0 AS (SELECT *, n_a - n_w AS n_o, s_a - s_w AS s_o, q_a - q_w AS q_o FROM m0),
b0 AS (SELECT 0 AS tree_id, term_index, term, CAST(1.0 AS DOUBLE) AS weight,
              {_variance_gain_sql('n_a', 's_a', 'q_a')} - n_w / n_a * {_variance_gain_sql('n_w', 's_w', 'q_w')}
              - n_o / n_a * {_variance_gain_sql('n_o', 's_o', 'q_o')} AS gain,
              s_w / n_w AS value_with, s_o / n_o AS value_without
       FROM g0 WHERE n_w > 0 AND n_o > 0 ORDER BY gain DESC, term_index LIMIT 1),
vals AS (SELECT 4 * 1.0 / (1 + exp(2 * 1.0 * value_with)) AS v0, 4 * -1.0 / (1 + exp(2 * -1.0 * value_with)) AS v1,
                4 * 1.0 / (1 + exp(2 * 1.0 * value_without)) AS v2, 4 * -1.0 / (1 + exp(2 * -1.0 * value_without)) AS v3 FROM b0),
cell AS (SELECT c.rid, CASE WHEN c.should_read = 1 THEN 0 ELSE 1 END
                       + CASE WHEN list_contains(c.toks, (SELECT term FROM b0)) THEN 0 ELSE 2 END AS k FROM c),
s1 AS (SELECT pv.term_index, pv.term, count(*) FILTER (WHERE k = 0) AS c0, count(*) FILTER (WHERE k = 1) AS c1,
              count(*) FILTER (WHERE k = 2) AS c2, count(*) FILTER (WHERE k = 3) AS c3
       FROM pv JOIN cell ON pv.rid = cell.rid GROUP BY pv.term_index, pv.term),
a1 AS (SELECT count(*) FILTER (WHERE k = 0) AS t0, count(*) FILTER (WHERE k = 1) AS t1,
              count(*) FILTER (WHERE k = 2) AS t2, count(*) FILTER (WHERE k = 3) AS t3 FROM cell),
m1 AS (SELECT term_index, term, c0 + c1 + c2 + c3 AS n_w,
              c0 * v0 + c1 * v1 + c2 * v2 + c3 * v3 AS s_w,
              c0 * (v0 * v0) + c1 * (v1 * v1) + c2 * (v2 * v2) + c3 * (v3 * v3) AS q_w,
              t0 + t1 + t2 + t3 AS n_a, t0 * v0 + t1 * v1 + t2 * v2 + t3 * v3 AS s_a,
              t0 * (v0 * v0) + t1 * (v1 * v1) + t2 * (v2 * v2) + t3 * (v3 * v3) AS q_a FROM s1, a1, vals),
g1 AS (SELECT *, n_a - n_w AS n_o, s_a - s_w AS s_o, q_a - q_w AS q_o FROM m1),
b1 AS (SELECT 1 AS tree_id, term_index, term, CAST(0.1 AS DOUBLE) AS weight,
              {_variance_gain_sql('n_a', 's_a', 'q_a')} - n_w / n_a * {_variance_gain_sql('n_w', 's_w', 'q_w')}
              - n_o / n_a * {_variance_gain_sql('n_o', 's_o', 'q_o')} AS gain,
              s_w / n_w AS value_with, s_o / n_o AS value_without
       FROM g1 WHERE n_w > 0 AND n_o > 0 ORDER BY gain DESC, term_index LIMIT 1)
SELECT tree_id, term_index, term, weight, gain, value_with, value_without FROM b0
UNION ALL SELECT tree_id, term_index, term, weight, gain, value_with, value_without FROM b1
"""
