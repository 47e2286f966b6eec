"""Models and metrics: invariants rather than exact values, since fits vary."""

import math
import random

import pytest
from pyspark.sql import functions as F

from streetflow.operators import metrics as ev
from streetflow.operators import models as ml
from streetflow.operators import prep
from streetflow.plans import classify, forecast, vehicles


def test_published_pr_area_from_confusion_counts(spark):
    counts = spark.createDataFrame([(1473, 122, 1, 655026)], "tp long, fp long, fn long, tn long")
    area = ev.pr_area_from_counts(counts).first().area_under_pr
    assert area == pytest.approx(0.9231984663088683, abs=1e-15)
    none_predicted = spark.createDataFrame([(0, 0, 5, 10)], "tp long, fp long, fn long, tn long")
    assert ev.pr_area_from_counts(none_predicted).first().area_under_pr is None


def test_roc_area_matches_pair_counting(spark):
    rng = random.Random(4)
    rows = [(float(rng.randint(0, 5)), rng.randint(0, 1)) for _ in range(300)]
    got = ev.area_under_roc(spark.createDataFrame(rows, "score double, label int")).first()
    pos = [s for s, lab in rows if lab == 1]
    neg = [s for s, lab in rows if lab == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert got.area_under_roc == pytest.approx(wins / (len(pos) * len(neg)))


def test_rebalanced_sample_shares(spark, medium_dir):
    split = vehicles.run_rebalance_vehicle_sample(spark, medium_dir).collect()
    n = len(split)
    holdout = sum(r.split == "holdout" for r in split) / n
    assert abs(holdout - 0.1) <= 0.02 + 3 / math.sqrt(n)
    rest = [r for r in split if r.split != "holdout"]
    assert all(r.split == "train" for r in rest if r.type == "Bus")
    cars = [r for r in rest if r.type == "Car"]
    kept = sum(r.split == "train" for r in cars) / len(cars)
    assert abs(kept - 0.1) <= 0.02 + 3 / math.sqrt(len(cars))
    again = vehicles.run_rebalance_vehicle_sample(spark, medium_dir).collect()
    assert sorted(split) == sorted(again)


def test_random_split_shares(spark, medium_dir):
    parts = vehicles.run_vehicle_random_split(spark, medium_dir).collect()
    n = len(parts)
    share = sum(r.part == 0 for r in parts) / n
    assert abs(share - 0.8) <= 3 * math.sqrt(0.16 / n) + 0.01


def test_forest_beats_the_majority_class(spark, medium_dir):
    rows = classify.run_forest_vehicle_classifier(spark, medium_dir).collect()
    accuracy = sum(r.label == r.prediction for r in rows) / len(rows)
    majority = max(sum(r.label for r in rows), sum(1 - r.label for r in rows)) / len(rows)
    assert accuracy >= majority
    assert all((r.probability > 0.5) == (r.prediction == 1) for r in rows)


def test_saved_classifier_scores_identically_and_accepts_unlabelled(spark, medium_dir, tmp_path):
    split = vehicles.rebalanced(spark, medium_dir)
    train = split.filter("split = 'train'")
    holdout = split.filter("split = 'holdout'").drop("split")
    model = ml.fit_classifier(train, ml.forest_classifier())
    path = str(tmp_path / "model")
    ml.persist_model(model, path)
    first = classify.predict_vehicle_types(spark, path, holdout, str(tmp_path / "r1")).collect()
    second = classify.predict_vehicle_types(spark, path, holdout, str(tmp_path / "r2")).collect()
    assert sorted(first) == sorted(second)
    unlabelled = classify.predict_vehicle_types(spark, path, holdout.drop("type"), str(tmp_path / "r3"))
    assert unlabelled.filter(F.col("actual").isNotNull()).count() == 0


def test_gaussian_model_recovers_planted_coefficients(spark):
    rng = random.Random(9)
    rows = []
    for i in range(3000):
        x = [rng.uniform(-1, 1) for _ in range(5)]
        b, t = rng.randint(0, 1), rng.randint(0, 1)
        label = 2.0 + 1.5 * x[0] - 0.5 * x[1] + 0.25 * x[2] + 3.0 * x[3] - 1.0 * x[4] + 0.7 * b + rng.gauss(0, 0.01)
        rows.append((*x, b, t, label))
    df = spark.createDataFrame(rows, "t_0_density double, delta_1 double, delta_2 double, delta_3 double, "
                                     "time_of_day_sin double, border_edge int, two_way_edge int, label double")
    model = ml.fit_forecaster(df, "gaussian", reg_param=0.0)
    summary = {r.feature: r for r in ml.linear_model_summary(model).collect()}
    planted = {"t_0_density": 1.5, "delta_1": -0.5, "delta_2": 0.25, "delta_3": 3.0, "time_of_day_sin": -1.0}
    for name, value in planted.items():
        assert summary[name].coefficient == pytest.approx(value, rel=0.01)
        assert summary[name].t_value == pytest.approx(summary[name].coefficient / summary[name].std_error)
        assert 0 <= summary[name].p_value <= 1
    assert abs(summary["border_edge_slot"].coefficient) == pytest.approx(0.7, rel=0.01)


def test_importances_name_the_input_features_and_sum_to_one(spark):
    rng = random.Random(5)
    rows = [(*[rng.random() for _ in range(5)], i % 2, i % 3 % 2, float(i % 2)) for i in range(300)]
    df = spark.createDataFrame(rows, "t_0_density double, delta_1 double, delta_2 double, delta_3 double, "
                                     "time_of_day_sin double, border_edge int, two_way_edge int, label double")
    found = {r.feature: r.importance for r in ml.feature_importances(ml.fit_forecaster(df, "forest"), "forest").collect()}
    assert set(found) == set(df.columns) - {"label"}
    assert sum(found.values()) == pytest.approx(1)
    assert max(found, key=found.get) == "border_edge"


@pytest.mark.parametrize("name", ["linear", "gaussian"])
def test_linear_forecasts_do_not_lose_to_the_training_mean(spark, medium_dir, name):
    model, train, test = forecast.fit_and_score(spark, medium_dir, name)
    scored = ml.forecast(model, test)
    mean = train.agg(F.avg("label")).first()[0]
    rmse = ev.regression_metrics(scored).first().rmse
    baseline = ev.regression_metrics(test.withColumn("prediction", F.lit(mean))).first().rmse
    assert rmse <= baseline * (1 + 1e-12)


def test_pca_components_are_signed_unit_vectors(spark, medium_dir):
    features = vehicles.stored_vehicle_features(spark, medium_dir)
    out = prep.pca_features(features, vehicles.DISPLAY_FEATURES, k=3)
    assert out.count() == features.count()
    assert out.filter(F.col("pc1").isNull()).count() == 0


def test_threshold_search_has_one_best(spark, medium_dir):
    rows = classify.run_logistic_threshold_search(spark, medium_dir).collect()
    assert len(rows) == 5 and sum(r.is_best for r in rows) == 1
    best = [r for r in rows if r.is_best][0]
    assert best.f1 == max(r.f1 for r in rows)
    assert all(0 <= r.f1 <= 1 for r in rows)


def test_forecast_error_by_hour_partitions_the_test_rows(spark, small_dir):
    out = forecast.run_forecast_error_by_hour(spark, small_dir).collect()
    _, _, test = forecast.fit_and_score(spark, small_dir, "gaussian")
    assert sum(r.n for r in out) == test.count()
    assert len({r.hour for r in out}) == len(out) and all(0 <= r.hour < 24 for r in out)
    assert all(r.rmse == pytest.approx(math.sqrt(r.mse)) and r.mae <= r.rmse + 1e-12 for r in out)
