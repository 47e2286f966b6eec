"""Laws of the fitted classifiers and forecasts, which hold for any fit."""

import math

import pytest
from pyspark.sql import functions as F

from streetflow.operators import models
from streetflow.plans import classify, counts, forecast, routing, vehicles


def test_logistic_classifier_predicts_by_its_probability(spark, small_dir):
    rows = classify.run_logistic_vehicle_classifier(spark, small_dir).collect()
    assert rows and len({r.id for r in rows}) == len(rows)
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability > 0.5) for r in rows)


def test_svm_classifier_predicts_by_the_side_of_its_plane(spark, small_dir):
    rows = classify.run_svm_vehicle_classifier(spark, small_dir).collect()
    assert rows and all(r.prediction == (r.score > 0) for r in rows)


@pytest.mark.parametrize("job", [forecast.run_poisson_density_forecast, forecast.run_forest_density_forecast])
def test_forecasts_cover_exactly_the_test_rows(spark, small_dir, job):
    got = job(spark, small_dir)
    test = forecast.split_frame(spark, small_dir).where("split = 'test'")
    keys = ["edge", "interval_id"]
    assert got.select(keys).exceptAll(test.select(keys)).isEmpty()
    assert test.select(keys).exceptAll(got.select(keys)).isEmpty()


def test_forest_forecasts_stay_within_the_training_labels(spark, small_dir):
    low, high = (forecast.split_frame(spark, small_dir).where("split = 'train'")
                 .agg(F.min("label"), F.max("label")).first())
    got = forecast.run_forest_density_forecast(spark, small_dir).agg(F.min("prediction"), F.max("prediction")).first()
    assert low - 1e-9 <= got[0] and got[1] <= high + 1e-9


def test_fit_statistics_follow_from_the_deviance(spark, small_dir):
    r = forecast.run_density_model_fit_statistics(spark, small_dir).first()
    assert r.n == forecast.split_frame(spark, small_dir).where("split = 'train'").count()
    assert (r.df_null, r.df_residual) == (r.n - 1, r.n - 8)
    assert r.deviance <= r.null_deviance * (1 + 1e-6)
    assert r.dispersion == pytest.approx(r.deviance / r.df_residual)
    assert r.aic == pytest.approx(r.n * (math.log(2 * math.pi * r.deviance / r.n) + 1) + 18)


def test_recommended_route_has_both_scenarios(spark, small_dir):
    rows = {r.scenario: r for r in routing.run_forecast_route_recommendation(spark, small_dir).collect()}
    assert set(rows) == {"predicted", "actual"}
    for r in rows.values():
        if r.path is not None:
            steps = r.path.split(" ")
            assert len(steps) == r.hops and r.cost >= 0


def test_source_demand_is_the_demand_of_the_sources(spark, small_dir):
    got = counts.run_expected_source_demand(spark, small_dir)
    keys = ["node_id", "weekday", "totalmin"]
    every = counts.run_expected_demand(spark, small_dir)
    assert got.join(every.withColumnRenamed("expected", "all"), keys).where("abs(expected - all) < 1e-9").count() == got.count()
    assert got.where("side is null").isEmpty()


def test_folds_depend_on_the_vehicle_alone(spark):
    rows = spark.range(3000).selectExpr("concat('v', id) AS id")
    fold = lambda df: {r.id: r.fold for r in models.with_fold(df, 3).collect()}
    one, other = fold(rows.repartition(1)), fold(rows.repartition(7))
    assert one == other and all(800 < list(one.values()).count(k) < 1200 for k in range(3))


def test_grid_search_has_one_best_point(spark, small_dir):
    train, _ = classify._splits(spark, small_dir)
    model, grid = models.tune_forest_classifier(train, bins=(20, 25), depths=(4, 6))
    rows = grid.collect()
    assert sorted((r.max_bins, r.max_depth) for r in rows) == [(20, 4), (20, 6), (25, 4), (25, 6)]
    best = [r for r in rows if r.is_best]
    assert len(best) == 1 and best[0].area_under_pr == max(r.area_under_pr for r in rows)
    assert model.stages[-1].getMaxDepth() == best[0].max_depth


def test_forecasters_are_compared_on_every_fold(spark, small_dir):
    rows = forecast.run_compare_density_forecasters(spark, small_dir, models=("linear", "forest")).collect()
    assert sorted((r.model, r.fold, r.dataset) for r in rows) == sorted(
        [(m, f, "train") for m in ("linear", "forest") for f in range(5)] + [(m, 0, "test") for m in ("linear", "forest")])
    assert all(r.rmse == pytest.approx(r.mse ** 0.5) and r.mae <= r.rmse + 1e-12 for r in rows)


def test_classifiers_are_compared_on_both_sets(spark, small_dir):
    rows = {(r.model, r.dataset): r.area_under_pr for r in classify.run_compare_vehicle_classifiers(spark, small_dir).collect()}
    assert set(rows) == {(m, d) for m in ("forest", "logistic", "svm") for d in ("test", "holdout")}
    assert all(0 <= area <= 1 for area in rows.values())


def test_observations_are_judged_by_vehicle(spark, small_dir):
    rows = classify.run_observation_type_classifier(spark, small_dir).collect()
    assert rows and len({r.id for r in rows}) == len(rows)
    assert all(0 <= r.bus_share <= 1 and r.prediction == (r.bus_share > 0.5) for r in rows)
    buses = sum(r.label for r in rows) / len(rows)
    assert sum(r.prediction == r.label for r in rows) / len(rows) >= max(buses, 1 - buses) - 1e-9


def test_histograms_of_both_classes_share_their_bins(spark, medium_dir):
    rows = vehicles.run_class_feature_histogram(spark, medium_dir).collect()
    features = vehicles.stored_vehicle_features(spark, medium_dir).toPandas()
    buses = features["type"] == "Bus"
    p = buses.sum() / (~buses).sum()
    for r in rows:
        values = features.loc[buses if r["class"] == "Bus" else ~buses, r.feature]
        low, high = features[r.feature].min(), features[r.feature].max()
        n = (((values - low) / ((high - low) / 10)).clip(upper=9.5).astype(int) == r.bin).sum()
        slack = 0 if r["class"] == "Bus" else 3 * (n * p * (1 - p)) ** 0.5 + 2
        assert abs(r["count"] - (n if r["class"] == "Bus" else n * p)) <= slack, r


def test_slot_forecast_has_each_edge_once(spark, small_dir):
    rows = forecast.run_slot_density_forecast(spark, small_dir).collect()
    assert rows and len({r.edge for r in rows}) == len(rows) and len({r.interval_id for r in rows}) == 1
    assert all(r.prediction is not None for r in rows)
