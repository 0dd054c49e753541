"""Training, scoring and evaluating the forest and the boosted model on title word counts.

The forest (5 trees, depth 5, Gini) and the boosted model (5 rounds, depth 3,
step 0.1) are trained on all clean corpus rows with the vocabulary saved by
:func:`shelfwise.plans.text.prepare_corpus`, and saved together with those
feature stages. Jobs that use "the saved model" load it, training first when
it is not saved yet.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.hashing import is_held_out
from shelfwise.functions.values import label_name, normalized_kind, utc_day
from shelfwise.operators import metrics as M
from shelfwise.operators import models as ML
from shelfwise.operators.cleaning import INDEX, LABEL, TITLE
from shelfwise.operators.features import feature_model, model_terms, vocabulary, vocabulary_terms
from shelfwise.operators.requests import first_arrivals
from shelfwise.plans import store
from shelfwise.plans.common import clean_table, labelled_file, output_dir, titles_with_labels
from shelfwise.plans.text import feature_stages, with_tokens
from shelfwise.sources.models import load_model, save_model
from shelfwise.sources.tables import read_table

FOREST = "forest"
BOOSTED = "boosted"
KINDS = {"rf": FOREST, "gbt": BOOSTED}


def estimator(kind: str, **settings):
    """A model kind with its stock settings, or with those given instead."""
    if kind == FOREST:
        return ML.forest(**{"num_trees": 5, "max_depth": 5, "impurity": "gini"} | settings)
    return ML.boosted(**{"max_iter": 5, "max_depth": 3, "step_size": 0.1} | settings)


def fit_model(spark: SparkSession, data_dir: str, kind: str, **settings) -> PipelineModel:
    """Fit ``kind`` on the clean corpus with the saved feature stages (not saved)."""
    return ML.fit(feature_stages(spark, data_dir), estimator(kind, **settings), clean_table(spark, data_dir))


def train_and_save(spark: SparkSession, data_dir: str, kind: str, **settings) -> PipelineModel:
    """Fit ``kind`` and save it with its feature stages, overwriting; returns the saved copy."""
    return store.put(spark, data_dir, kind, fit_model(spark, data_dir, kind, **settings))


def saved_model(spark: SparkSession, data_dir: str, kind: str) -> PipelineModel:
    return store.get(spark, data_dir, kind, lambda: train_and_save(spark, data_dir, kind))


def nodes_of(spark: SparkSession, data_dir: str, kind: str, model: PipelineModel) -> DataFrame:
    """The model's nodes, with terms from the vocabulary that it was trained on."""
    terms = list(enumerate(model_terms(PipelineModel(model.stages[:-1]))))
    vocab = spark.createDataFrame(terms, "term_index int, term string")
    return ML.tree_nodes(spark, store.saved_path(spark, data_dir, kind), model, vocab)


def rf_train(spark: SparkSession, data_dir: str, num_trees: int = 5, max_depth: int = 5,
             impurity: str = "gini") -> DataFrame:
    """Train and save the forest; one row per node of its trees."""
    model = train_and_save(spark, data_dir, FOREST, num_trees=num_trees, max_depth=max_depth, impurity=impurity)
    return nodes_of(spark, data_dir, FOREST, model)


def gbt_train(spark: SparkSession, data_dir: str, max_iter: int = 5, max_depth: int = 3,
              step_size: float = 0.1) -> DataFrame:
    """Train and save the boosted model; one row per node of its trees."""
    model = train_and_save(spark, data_dir, BOOSTED, max_iter=max_iter, max_depth=max_depth, step_size=step_size)
    return nodes_of(spark, data_dir, BOOSTED, model)


def _tree_summary(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    model = saved_model(spark, data_dir, kind)
    nodes = nodes_of(spark, data_dir, kind, model)
    sizes = nodes.groupBy("tree_id").agg(
        F.count(F.lit(1)).cast("int").alias("num_nodes"),
        F.count_if("is_leaf").cast("int").alias("num_leaves"),
        F.first("tree_weight").alias("tree_weight"),
    )
    depths = spark.createDataFrame(ML.tree_depths(model), "tree_id int, depth int")
    return sizes.join(F.broadcast(depths), "tree_id").select("tree_id", "num_nodes", "num_leaves", "depth", "tree_weight")


def rf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, depth and weight of each tree of the forest."""
    return _tree_summary(spark, data_dir, FOREST)


def gbt_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, depth and weight of each tree of the boosted model."""
    return _tree_summary(spark, data_dir, BOOSTED)


def scored_test_rows(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return saved_model(spark, data_dir, kind).transform(clean_table(spark, data_dir, "test_ratings"))


def rf_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-1 probability and class of each clean test row under the saved forest."""
    return scored_test_rows(spark, data_dir, FOREST).select(INDEX, ML.p1().alias("p1"), "prediction")


def gbt_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, class-1 probability and class of each clean test row under the saved boosted model."""
    scored = scored_test_rows(spark, data_dir, BOOSTED)
    return scored.select(INDEX, ML.margin().alias("margin"), ML.p1().alias("p1"), "prediction")


def evaluation(spark: SparkSession, data_dir: str, kind: str, test_csv: str | None = None) -> DataFrame:
    """Confusion counts and rates of a saved model on clean labelled rows.

    The rows are the ``test_ratings`` table, or the labelled CSV file(s) at
    ``test_csv`` when given, which need only a title and a label.
    """
    if test_csv is None:
        rows = clean_table(spark, data_dir, "test_ratings")
    else:
        rows = labelled_file(spark, test_csv)
    scored = saved_model(spark, data_dir, kind).transform(rows)
    return M.binary_metrics(scored, LABEL, "prediction")


def rf_evaluate(spark: SparkSession, data_dir: str, test_csv: str | None = None) -> DataFrame:
    """Confusion counts and rates of the saved forest on the clean test rows (or a labelled CSV file)."""
    return evaluation(spark, data_dir, FOREST, test_csv)


def gbt_evaluate(spark: SparkSession, data_dir: str, test_csv: str | None = None) -> DataFrame:
    """Confusion counts and rates of the saved boosted model on the clean test rows (or a labelled CSV file)."""
    return evaluation(spark, data_dir, BOOSTED, test_csv)


def _models_of_one_vocabulary(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, PipelineModel]:
    """The saved forest and boosted model, which can then score the same feature vectors."""
    forest, boosted = saved_model(spark, data_dir, FOREST), saved_model(spark, data_dir, BOOSTED)
    if forest.stages[-2].vocabulary != boosted.stages[-2].vocabulary:
        raise ValueError("forest and boosted model were trained on different vocabularies")
    return forest, boosted


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest and the boosted model evaluated on the same clean test rows, in one pass.

    Both models use the saved vocabulary, so the test rows are featurized
    once, each classifier adds its own prediction column, and one aggregation
    counts the confusion cells of both.
    """
    forest, boosted = _models_of_one_vocabulary(spark, data_dir)
    return compared(PipelineModel(forest.stages[:-1]), clean_table(spark, data_dir, "test_ratings"),
                    [({"model": "rf"}, forest), ({"model": "gbt"}, boosted)])


def impurity_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock forest grown with Gini and with entropy splits, evaluated on the same clean test rows.

    The Gini forest is the saved one; the entropy forest is trained with the
    same trees, depth, seed and vocabulary. The test rows are featurized once
    and both forests are counted in one aggregation.
    """
    gini = saved_model(spark, data_dir, FOREST)
    stages = PipelineModel(gini.stages[:-1])
    entropy = ML.fit(stages, ML.forest(num_trees=5, max_depth=5, impurity="entropy"), clean_table(spark, data_dir))
    return compared(stages, clean_table(spark, data_dir, "test_ratings"),
                    [({"impurity": "gini"}, gini), ({"impurity": "entropy"}, entropy)])


def compared(stages: PipelineModel, rows: DataFrame, models: list[tuple[dict, PipelineModel]]) -> DataFrame:
    """Confusion counts and rates of several models over the same rows, in one pass; each comes with columns that name it.

    The models share the feature ``stages``, and each distinct title is scored once.
    """
    titles = stages.transform(titles_with_labels(rows))
    cells, per_model = [], []
    for i, (names, model) in enumerate(models):
        clf = ML.classifier_of(model).copy().setPredictionCol(f"_p{i}").setProbabilityCol("").setRawPredictionCol("")
        titles = clf.transform(titles)
        cells.append(F.struct(*M.title_counts("positives", "negatives", f"_p{i}")).alias(f"_c{i}"))
        per_model.append(F.struct(
            *[F.lit(value).alias(name) for name, value in names.items()], *[F.col(f"_c{i}.{c}").alias(c) for c in M.COUNT_COLUMNS]
        ))
    return titles.agg(*cells).select(F.inline(F.array(*per_model))).select("*", *M.rate_columns())


def predict(model: PipelineModel, rows: DataFrame, text: str = TITLE) -> DataFrame:
    """Adds ``prediction`` and ``label_name``; a null text keeps its row with null for both."""
    scored = model.transform(rows)
    pred = F.when(F.col(text).isNotNull(), F.col("prediction"))
    return scored.withColumn("prediction", pred).withColumn("label_name", label_name(F.col("prediction")))


def _predict_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    requests = read_table(spark, data_dir, "title_requests").select("request_id", "received_at", TITLE)
    return predict(saved_model(spark, data_dir, kind), requests).select(
        "request_id", "received_at", TITLE, "prediction", "label_name"
    )


def predict_titles(spark: SparkSession, data_dir: str, titles: list[str | None], kind: str = FOREST) -> DataFrame:
    """Class names for a few titles typed in by hand (for interactive use; tables go through :func:`predict`)."""
    rows = spark.createDataFrame([(t,) for t in titles], f"{TITLE} string")
    return predict(saved_model(spark, data_dir, kind), rows).select(TITLE, "prediction", "label_name")


def rf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved forest's class name for every requested title."""
    return _predict_requests(spark, data_dir, FOREST)


def gbt_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved boosted model's class name for every requested title."""
    return _predict_requests(spark, data_dir, BOOSTED)


def _roundtrip(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    before = fit_model(spark, data_dir, kind)
    path = output_dir(spark, data_dir, f"roundtrip/{kind}")
    save_model(before, path)
    after = load_model(path)
    featurized = feature_stages(spark, data_dir).transform(clean_table(spark, data_dir, "test_ratings"))
    scored = ML.renamed_classifier(after, "_after").transform(ML.renamed_classifier(before, "_before").transform(featurized))
    return scored.select(
        INDEX,
        ML.p1("probability_before").alias("p1_before"),
        ML.p1("probability_after").alias("p1_after"),
        "prediction_before",
        "prediction_after",
    )


def rf_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """A freshly trained forest and its saved-and-loaded copy scoring the same test rows."""
    return _roundtrip(spark, data_dir, FOREST)


def gbt_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """A freshly trained boosted model and its saved-and-loaded copy scoring the same test rows."""
    return _roundtrip(spark, data_dir, BOOSTED)


def tree_split_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary terms the saved forest splits on: split nodes and trees using each."""
    nodes = nodes_of(spark, data_dir, FOREST, saved_model(spark, data_dir, FOREST)).filter(~F.col("is_leaf"))
    return nodes.groupBy(F.col("feature_index").alias("term_index"), "term").agg(
        F.count(F.lit(1)).alias("splits"), F.countDistinct("tree_id").cast("int").alias("trees")
    )


def prediction_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of first arrival: requests with a title and the share the forest predicts positive."""
    requests = first_arrivals(read_table(spark, data_dir, "title_requests").select("request_id", "received_at", TITLE))
    titled = requests.filter(F.col(TITLE).isNotNull())
    scored = saved_model(spark, data_dir, FOREST).transform(titled)
    daily = scored.groupBy(utc_day(F.col("first_received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("prediction") == 1).alias("predicted_positive")
    )
    return daily.withColumn("share", F.col("predicted_positive") / F.col("requests"))


def served_accuracy_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of first arrival and model: how well it served the requests whose title has a known label.

    A title's known label is the one that most of its clean test rows carry; a
    draw gives none. Each model scores every labelled title once, and requests
    are counted per title before they meet the scores, so a title that many
    ask for costs one row a day.
    """
    lead = F.count_if(F.col(LABEL) == 1) - F.count_if(F.col(LABEL) == 0)
    votes = clean_table(spark, data_dir, "test_ratings").groupBy(TITLE).agg(lead.alias("lead")).where("lead <> 0")
    known = votes.select(TITLE, (F.col("lead") > 0).alias("positive"))
    forest, boosted = (
        saved_model(spark, data_dir, kind).transform(known).select(
            TITLE, F.lit(name).alias("model"), "positive", (F.col("prediction") == 1).alias("predicted")
        )
        for name, kind in KINDS.items()
    )
    requests = read_table(spark, data_dir, "title_requests").select("request_id", "received_at", "model_kind", TITLE)
    asked = first_arrivals(requests).groupBy(
        utc_day(F.col("first_received_at")).alias("day"), normalized_kind("model_kind").alias("model"), TITLE
    ).agg(F.count(F.lit(1)).alias("requests"))

    def total(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("requests")).otherwise(0))

    daily = asked.join(forest.unionByName(boosted), ["model", TITLE]).groupBy("day", "model").agg(
        F.sum("requests").alias("requests"),
        total("positive").alias("positives"),
        total("NOT positive AND NOT predicted").alias("tn"),
        total("NOT positive AND predicted").alias("fp"),
        total("positive AND NOT predicted").alias("fn"),
        total("positive AND predicted").alias("tp"),
    )
    return M.with_rates(daily)


HOLDOUT_MIN_DF = 5


def _holdout(spark: SparkSession, data_dir: str, make_estimator) -> DataFrame:
    rows = clean_table(spark, data_dir).withColumn("_test", is_held_out(F.col(TITLE)))
    train = rows.filter(~F.col("_test"))
    test = rows.filter(F.col("_test"))
    terms = vocabulary_terms(vocabulary(with_tokens(train), min_df=HOLDOUT_MIN_DF))
    model = ML.fit(feature_model(TITLE, terms), make_estimator(), train)
    metrics = M.binary_metrics(model.transform(test), LABEL, "prediction")
    sizes = rows.agg(F.count_if(~F.col("_test")).alias("train_rows"), F.count_if(F.col("_test")).alias("test_rows"))
    return sizes.crossJoin(metrics)


def held_out_models(
    spark: SparkSession, data_dir: str, min_df: int = HOLDOUT_MIN_DF
) -> tuple[DataFrame, dict[str, PipelineModel]]:
    """The held-out side of the corpus, and both models trained on the other side with one vocabulary."""
    rows = clean_table(spark, data_dir).withColumn("_test", is_held_out(F.col(TITLE)))
    train, test = rows.filter(~F.col("_test")), rows.filter(F.col("_test"))
    stages = feature_model(TITLE, vocabulary_terms(vocabulary(with_tokens(train), min_df=min_df)))
    return test, dict(zip(KINDS, ML.fit_all(stages, [estimator(kind) for kind in KINDS.values()], train)))


def held_out_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest and the boosted model trained on the same title-hash training side and measured
    on the same held-out side, with one vocabulary and one scoring pass.

    Unlike the test file, the held-out side shares no title with the training
    rows, so the comparison is not flattered by memorised titles.
    """
    test, models = held_out_models(spark, data_dir)
    stages = PipelineModel(models["rf"].stages[:-1])
    return compared(stages, test, [({"model": name}, model) for name, model in models.items()])


def best_threshold(scored: DataFrame) -> tuple[float | None, int, float]:
    """The class-1 probability from which on predicting 1 gives the highest F1, the number of rows, and that F1.

    On ties the highest probability wins; without rows it is None. Rows are
    first counted per probability, of which trees of bounded depth give few.
    """
    by_p1 = scored.groupBy(ML.p1().alias("p1")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(LABEL) == 1).alias("positives")
    )
    down_to_here = Window.orderBy(F.desc("p1")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everywhere = Window.partitionBy()
    f1 = 2 * F.sum("positives").over(down_to_here) / (
        F.sum("rows").over(down_to_here) + F.sum("positives").over(everywhere)
    )
    best = by_p1.select("p1", "rows", f1.alias("f1")).agg(
        F.max(F.struct("f1", "p1")).alias("best"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")
    ).first()
    return (best.best.p1, best.rows, best.best.f1) if best.best else (None, 0, 0.0)


def tuned_threshold_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models with the decision threshold that finds rare positives best on held-out rows, on the test file.

    The models learn from the other side of the title-hash split. They are
    saved with their feature stages, and their thresholds in a table beside them.
    """
    held_out, models = held_out_models(spark, data_dir)
    results, thresholds = [], []
    for name, fitted in models.items():
        model = store.put(spark, data_dir, f"tuned_{name}", fitted)
        threshold, rows, f1 = best_threshold(model.transform(held_out))
        thresholds.append((name, threshold))
        positive = F.coalesce(ML.p1() >= F.lit(threshold), F.lit(False)).cast("double")
        scored = model.transform(clean_table(spark, data_dir, "test_ratings")).withColumn("tuned", positive)
        results.append(M.binary_metrics(scored, LABEL, "tuned").select(
            F.lit(name).alias("model"), F.lit(threshold).cast("double").alias("threshold"),
            F.lit(rows).cast("long").alias("held_out_rows"), F.lit(f1).alias("held_out_f1"), "*",
        ))
    table = spark.createDataFrame(thresholds, "model string, threshold double")
    table.write.mode("overwrite").parquet(output_dir(spark, data_dir, "models/tuned_thresholds"))
    return results[0].unionByName(results[1])


def holdout_forest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """A forest trained on rows outside the title-hash holdout, measured on the held-out rows."""
    return _holdout(spark, data_dir, lambda: ML.forest(num_trees=5, max_depth=5, impurity="gini", seed=42))


def holdout_boosted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """A boosted model trained on rows outside the title-hash holdout, measured on the held-out rows."""
    return _holdout(spark, data_dir, lambda: ML.boosted(max_iter=5, max_depth=3, step_size=0.1, seed=42))


CALIBRATION_BANDS = 10


def calibration_bands(spark: SparkSession, data_dir: str, bands: int = CALIBRATION_BANDS) -> DataFrame:
    """For each saved model and each equal-width band of its class-1 probability on the clean test rows:
    rows, labelled positives, mean probability and positive share.

    A well calibrated model has a positive share close to the mean probability
    in every band. Both models score the featurized rows in one pass, and the
    bands are one grouped aggregation.
    """
    forest, boosted = _models_of_one_vocabulary(spark, data_dir)
    rows = PipelineModel(forest.stages[:-1]).transform(clean_table(spark, data_dir, "test_ratings"))
    for name, model in (("rf", forest), ("gbt", boosted)):
        clf = ML.classifier_of(model).copy().setProbabilityCol(f"_prob_{name}")
        rows = clf.setPredictionCol(f"_pred_{name}").setRawPredictionCol(f"_raw_{name}").transform(rows)
    scored = rows.select(
        LABEL,
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("model"), ML.p1(f"_prob_{name}").alias("p1")) for name in ("rf", "gbt")
        ])),
    )
    band = F.least(F.floor(F.col("p1") * bands), F.lit(bands - 1)).cast("int")
    out = scored.groupBy("model", band.alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(LABEL) == 1).alias("positives"),
        F.avg("p1").alias("mean_p1"),
    )
    return out.select(
        "model", "band", (F.col("band") / bands).alias("p1_from"), ((F.col("band") + 1) / bands).alias("p1_to"),
        "rows", "positives", "mean_p1", (F.col("positives") / F.col("rows")).alias("positive_share"),
    )
