"""Choosing models and keeping them up to date: cross-validation, new deliveries of ratings, and users' reading lists."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.hashing import is_held_out, md5_bucket
from shelfwise.operators import metrics as M
from shelfwise.operators import models as ML
from shelfwise.operators.cleaning import LABEL, TITLE
from shelfwise.operators.features import feature_model, vocabulary_terms
from shelfwise.plans import store
from shelfwise.plans.common import clean_table, output_dir
from shelfwise.plans.text import corpus_vocabulary
from shelfwise.plans.training import BOOSTED, KINDS, compared, estimator, saved_model
from shelfwise.session import ensure_checkpoint_dir
from shelfwise.sources.tables import read_table


def features_of(rows: DataFrame) -> PipelineModel:
    """Feature stages with the vocabulary of the given training rows."""
    return feature_model(TITLE, vocabulary_terms(corpus_vocabulary(rows)))


def refresh_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain both models with a new delivery of ratings (``test_ratings``), and keep whichever is no worse.

    The old models learn from the corpus alone, the new ones from corpus and
    delivery; held-out titles teach neither. Both are measured on the
    delivery's held-out rows. The old models are saved with their feature
    stages, and replaced only where the new one's F1 is at least as high.
    """
    corpus, delivery = clean_table(spark, data_dir), clean_table(spark, data_dir, "test_ratings")
    held_out = is_held_out(F.col(TITLE))
    old_rows = corpus.where(~held_out)
    new_rows = old_rows.unionByName(delivery.where(~held_out))
    test = delivery.where(held_out)
    sides = {"old": (features_of(old_rows), old_rows, old_rows.count()), "new": (features_of(new_rows), new_rows, new_rows.count())}
    # Both kinds learn from the same rows, which are prepared once for them.
    models = {
        side: dict(zip(KINDS, ML.fit_all(stages, [estimator(kind) for kind in KINDS.values()], rows)))
        for side, (stages, rows, _) in sides.items()
    }
    results = []
    for name in KINDS:
        fitted = {side: models[side][name] for side in sides}
        old, new = (M.binary_metrics(fitted[side].transform(test), LABEL, "prediction").first() for side in ("old", "new"))
        promoted = new.f1 >= old.f1
        store.put(spark, data_dir, f"current_{name}", fitted["old"])
        if promoted:
            store.put(spark, data_dir, f"current_{name}", fitted["new"])
        results.append((
            name, sides["old"][2], sides["new"][2], old.tn + old.fp + old.fn + old.tp, old.fn + old.tp,
            old.tp, old.fp, old.f1, new.tp, new.fp, new.f1, promoted,
        ))
    return spark.createDataFrame(
        results,
        "model string, old_train_rows long, new_train_rows long, test_rows long, positives long, old_tp long, old_fp long, "
        "old_f1 double, new_tp long, new_fp long, new_f1 double, promoted boolean",
    )


FOLDS = 3


def cross_validated_selection(
    spark: SparkSession, data_dir: str, depths: tuple[int, ...] = (3, 6), trees: int = 10
) -> DataFrame:
    """Model kind and tree depth chosen by cross-validation, and the winner's F1 on the test file.

    Rows are dealt to folds by a stable hash of their title, so copies of a
    title are never on both sides. Each candidate scores every fold after
    learning from the others. The one of highest F1 then learns from the whole
    corpus and is saved with its feature stages; ties go to the first candidate.
    """
    rows = clean_table(spark, data_dir)
    fold = md5_bucket(F.col(TITLE), buckets=FOLDS)
    size = {"rf": "num_trees", "gbt": "max_iter"}
    candidates = [(name, depth) for name in KINDS for depth in depths]
    estimators = [estimator(KINDS[name], **{size[name]: trees, "max_depth": depth}) for name, depth in candidates]

    def scored(i: int) -> DataFrame:
        """The confusion counts of all candidates on fold ``i``, after one preparation of the other folds for all of them."""
        train = rows.where(fold != i)
        stages = features_of(train)
        models = ML.fit_all(stages, estimators, train)
        counts = compared(stages, rows.where(fold == i), [({"candidate": c}, model) for c, model in enumerate(models)])
        return spark.createDataFrame(counts.collect(), counts.schema)

    with ThreadPoolExecutor(FOLDS) as pool:
        folds = reduce(DataFrame.unionByName, pool.map(scored, range(FOLDS)))
    found = M.with_rates(folds.groupBy("candidate").agg(*[F.sum(c).alias(c) for c in M.COUNT_COLUMNS])).orderBy("candidate")
    found = [row[1:] for row in found.collect()]
    best = max(range(len(found)), key=lambda i: found[i][-1])
    winner = store.put(spark, data_dir, "selected_model", ML.fit(features_of(rows), estimators[best], rows))
    test_f1 = M.binary_metrics(winner.transform(clean_table(spark, data_dir, "test_ratings")), LABEL, "prediction").first().f1
    table = [(*c, *m, i == best, test_f1 if i == best else None) for i, (c, m) in enumerate(zip(candidates, found))]
    return spark.createDataFrame(
        table,
        "model string, max_depth int, tn long, fp long, fn long, tp long, accuracy double, precision double, recall double, "
        "f1 double, chosen boolean, test_f1 double",
    )


def user_reading_lists(spark: SparkSession, data_dir: str, length: int = 10) -> DataFrame:
    """Per user, the ``length`` books they haven't rated whose titles the boosted model recommends most.

    Books are ranked once for all users and written as a table. A user's n-th
    unrated book stands n places down that ranking, plus one place for every
    rated book above it. So only a user's rated books near the top matter, and
    no user is ever paired with all books.
    """
    rows = clean_table(spark, data_dir).select("isbn", TITLE, "user_id")
    titles = rows.groupBy("isbn", TITLE).agg(F.count(F.lit(1)).alias("rows"))
    named = titles.groupBy("isbn").agg(F.min(F.struct((-F.col("rows")).alias("fewest"), TITLE)).alias("most"))
    readers = rows.select("isbn", "user_id").distinct().groupBy("isbn").agg(F.count(F.lit(1)).alias("readers"))
    books = named.select("isbn", F.col(f"most.{TITLE}").alias(TITLE)).join(readers, "isbn")
    scored = saved_model(spark, data_dir, BOOSTED).transform(books).select("isbn", TITLE, ML.p1().alias("p1"), "readers")
    path = output_dir(spark, data_dir, "scored_books")
    ranked(scored, [F.desc("p1"), F.desc("readers"), F.asc("isbn")], "place").write.mode("overwrite").parquet(path)
    scored = spark.read.parquet(path)

    ratings = read_table(spark, data_dir, "book_ratings").select("user_id", "isbn").distinct()
    places = ratings.join(scored.select("isbn", "place"), "isbn", "left")
    rated_above = F.row_number().over(Window.partitionBy("user_id").orderBy(F.asc_nulls_last("place"))) - 1
    # How many unrated books stand above each rated one.
    unrated_above = F.col("place") - 1 - rated_above
    per_user = places.select("user_id", unrated_above.alias("unrated_above")).groupBy("user_id").agg(
        F.array(*[F.count_if(F.col("unrated_above") < n) for n in range(1, length + 1)]).alias("skipped")
    )
    wanted = per_user.select("user_id", F.posexplode("skipped").alias("at", "skipped")).select(
        "user_id", (F.col("at") + 1).alias("rank"), (F.col("at") + 1 + F.col("skipped")).alias("place")
    )
    return wanted.join(scored, "place").select("user_id", "rank", "isbn", TITLE, "p1", "readers")


def ranked(df: DataFrame, order: list, name: str) -> DataFrame:
    """``df`` with its place in ``order``, from 1, which must leave no ties.

    Rows are sorted in ranges. Each range is numbered on its own and starts
    after the rows of those before it, so no task sees all rows. The numbers
    are checkpointed, so that a lost executor can't change them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    cut = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("range_row", F.monotonically_increasing_id())
    cut = cut.checkpoint()
    part = F.shiftright("range_row", 33)
    sizes = cut.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    before = F.coalesce(F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = F.broadcast(sizes.select("part", before.alias("before")))
    place = F.col("before") + F.col("range_row").bitwiseAND((1 << 33) - 1) + 1
    return cut.withColumn("part", part).join(starts, "part").withColumn(name, place).drop("part", "before", "range_row")
