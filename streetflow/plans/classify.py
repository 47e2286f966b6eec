"""Car-or-bus classification jobs: fitting, tuning, scoring and comparison."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetflow.functions import draws
from streetflow.operators import metrics as ev
from streetflow.operators import models as ml
from streetflow.operators import prep
from streetflow.operators.vehicles import trip_durations
from streetflow.plans.common import table
from streetflow.plans.vehicles import rebalanced, stored_vehicle_features
from streetflow.session import run_dir
from streetflow.sources.files import report_lines, write_report


def _splits(spark: SparkSession, data_dir: str):
    split = rebalanced(spark, data_dir)
    return (split.filter(F.col("split") == "train").drop("split"),
            split.filter(F.col("split") == "holdout").drop("split"))


def _holdout_scores(spark, data_dir, estimator) -> DataFrame:
    train, holdout = _splits(spark, data_dir)
    model = ml.fit_classifier(train, estimator)
    return model, holdout


def run_forest_vehicle_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    model, holdout = _holdout_scores(spark, data_dir, ml.forest_classifier())
    return ml.score_probabilities(model, holdout).select("id", "label", "prediction", "probability")


def run_logistic_vehicle_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    model, holdout = _holdout_scores(spark, data_dir, ml.logistic_classifier())
    return ml.score_probabilities(model, holdout).select("id", "label", "prediction", "probability")


def run_svm_vehicle_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    model, holdout = _holdout_scores(spark, data_dir, ml.svm_classifier())
    return ml.score_margins(model, holdout).select("id", "label", "prediction", "score")


def model_path(spark: SparkSession, name: str) -> str:
    return os.path.join(run_dir(spark, "models"), name)


def train_vehicle_classifier(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Grid search the forest on the rebalanced training set, save the best
    model at ``path`` and write a text report beside it."""
    train, _ = _splits(spark, data_dir)
    train = train.cache()
    best, grid = ml.tune_forest_classifier(train)
    ml.persist_model(best, path)
    rows = grid.orderBy("max_bins", "max_depth").collect()
    lines = [f"max_bins={r['max_bins']}\tmax_depth={r['max_depth']}\t"
             f"area_under_pr={r['area_under_pr']:.6f}\tbest={r['is_best']}" for r in rows]
    write_report(report_lines(spark, lines), path + "_report")
    train.unpersist()
    return grid


def run_train_vehicle_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_vehicle_classifier(spark, data_dir, model_path(spark, "vehicle_classifier"))


def predict_vehicle_types(spark: SparkSession, model_dir: str, vehicles: DataFrame,
                          report_dir: str) -> DataFrame:
    """Score vehicles with a saved classifier; write the confusion report.

    Input without a ``type`` column is accepted; ``actual`` is then NULL.
    """
    model = ml.load_pipeline(model_dir)
    scored = ml.score_probabilities(model, vehicles)
    named = F.when(F.col("prediction") == 1, "Bus").otherwise("Car")
    actual = F.col("type") if "type" in vehicles.columns else F.lit(None).cast("string")
    out = scored.select("id", actual.alias("actual"), named.alias("predicted"),
                        "label", "prediction").cache()
    labelled = out.filter(F.col("label").isNotNull())
    counts = ev.pr_area_from_counts(ev.hard_counts(labelled)).first()
    per_class = {r["predicted"]: r["count"] for r in out.groupBy("predicted").count().collect()}
    total = (counts["tp"] + counts["fp"] + counts["fn"] + counts["tn"]) or 1
    lines = [f"TN\t{counts['tn']}", f"FP\t{counts['fp']}", f"FN\t{counts['fn']}",
             f"TP\t{counts['tp']}", f"error_rate\t{(counts['fp'] + counts['fn']) / total}",
             f"area_under_pr\t{counts['area_under_pr']}"]
    lines += [f"predicted_{k}\t{v}" for k, v in sorted(per_class.items())]
    write_report(report_lines(spark, lines), report_dir)
    result = out.select("id", "actual", "predicted")
    return result


def run_predict_vehicle_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the classifier, then score the holdout from the saved copy."""
    path = model_path(spark, "vehicle_classifier")
    train, holdout = _splits(spark, data_dir)
    ml.persist_model(ml.fit_classifier(train, ml.forest_classifier(bins=30, depth=8)), path)
    return predict_vehicle_types(spark, path, holdout, path + "_prediction_report")


def run_compare_vehicle_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """PR area of forest, logistic and SVM on the rebalanced test split and
    on the natural holdout."""
    train, holdout = _splits(spark, data_dir)
    parts = prep.random_split(train, "id", (0.8, 0.2), prep.SEED, purpose="fit_test")
    fit = parts.filter(F.col("part") == 0).drop("part").cache()
    test = parts.filter(F.col("part") == 1).drop("part")
    results = None
    for name, est, scorer in (("forest", ml.forest_classifier(), ml.score_probabilities),
                              ("logistic", ml.logistic_classifier(), ml.score_probabilities),
                              ("svm", ml.svm_classifier(), ml.score_margins)):
        model = ml.fit_classifier(fit, est, ml.EXPLORATORY_FEATURES)
        for dataset, rows in (("test", test), ("holdout", holdout)):
            area = ev.area_under_pr(scorer(model, rows)).select(
                F.lit(name).alias("model"), F.lit(dataset).alias("dataset"),
                F.coalesce("area_under_pr", F.lit(0.0)).alias("area_under_pr"))
            results = area if results is None else results.unionByName(area)
    return results


def run_logistic_threshold_search(spark: SparkSession, data_dir: str,
                                  thresholds=(0.1, 0.3, 0.5, 0.7, 0.9), folds: int = 3) -> DataFrame:
    """Mean cross-validated F1 of the bus class per decision threshold, on the
    earliest 80% of vehicles by (first time, id)."""
    features = stored_vehicle_features(spark, data_dir)
    first = trip_durations(table(spark, data_dir, "positions")).select("id", "first_time")
    dated = features.join(first, "id")
    numbered = prep.ordered_row_number(dated, "first_time", "id")
    n = dated.count()
    early = numbered.filter(F.col("row_number") <= 0.8 * n).drop("row_number", "first_time")
    early = early.withColumn("fold", F.floor(draws.uniform(prep.SEED, "threshold_fold", F.col("id"))
                                             * folds).cast("int")).cache()
    scored = None
    for k in range(folds):
        model = ml.fit_classifier(early.filter(F.col("fold") != k), ml.logistic_classifier())
        s = ml.score_probabilities(model, early.filter(F.col("fold") == k)).withColumn("fold", F.lit(k))
        scored = s if scored is None else scored.unionByName(s)
    grid = spark.createDataFrame([(float(t),) for t in thresholds], "threshold double")
    pred = F.col("probability") > F.col("threshold")
    lab = F.col("label") == 1
    # One row per candidate threshold.
    per_fold = (scored.crossJoin(F.broadcast(grid)).groupBy("threshold", "fold")
                .agg(F.count_if(pred & lab).alias("tp"), F.count_if(pred & ~lab).alias("fp"),
                     F.count_if(~pred & lab).alias("fn")))
    f1 = F.when(2 * F.col("tp") + F.col("fp") + F.col("fn") > 0,
                2 * F.col("tp") / (2 * F.col("tp") + F.col("fp") + F.col("fn"))).otherwise(0.0)
    mean = per_fold.withColumn("f1", f1).groupBy("threshold").agg(F.avg("f1").alias("f1"))
    best = mean.agg(F.min(F.struct((-F.col("f1")).alias("_n"), F.col("threshold").alias("_t")))
                    .alias("_b")).select(F.col("_b._t").alias("_best"))
    return (mean.crossJoin(best)
            .select("threshold", "f1", (F.col("threshold") == F.col("_best")).alias("is_best")))


OBSERVATION_FEATURES = ["angle", "speed", "second_of_day", "x", "y", "pos"]


def run_observation_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify single observations, split 70/30 by vehicle, and report each
    test vehicle's share of observations predicted to be a bus."""
    trace = table(spark, data_dir, "positions")
    rows = (trace.withColumn("second_of_day", F.pmod(F.col("time"), F.lit(86400)).cast("double"))
            .select("id", "type", *[F.col(c).cast("double").alias(c) for c in OBSERVATION_FEATURES])
            .dropna())
    parts = prep.random_split(rows, "id", (0.7, 0.3), prep.SEED, purpose="observation_split")
    train = parts.filter(F.col("part") == 0)
    test = parts.filter(F.col("part") == 1)
    model = ml.fit_classifier(train, ml.large_forest_classifier(trees=100, depth=10), OBSERVATION_FEATURES)
    scored = model.transform(ml.with_bus_label(test))
    return (scored.groupBy("id").agg(F.max("label").cast("int").alias("label"),
                                     F.avg("prediction").alias("bus_share"))
            .withColumn("prediction", (F.col("bus_share") > 0.5).cast("int")))
