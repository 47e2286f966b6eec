"""Density forecasting jobs: the forecasting frame, its split and encodings,
the five regressors, their comparison and the saved routing model."""

from __future__ import annotations

import os
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetflow.operators import edges as ed
from streetflow.operators import metrics as ev
from streetflow.operators import models as ml
from streetflow.operators import prep
from streetflow.operators.network import edge_flags
from streetflow.plans.common import stored, table
from streetflow.plans.panel import EDGE_PANEL_CTE, stored_panel
from streetflow.plans.vehicles import rebalanced
from streetflow.session import run_dir
from streetflow.sources.files import report_lines, write_report

FRAME_COLUMNS = ["edge", "interval_id", "t_0_density", "delta_1", "delta_2", "delta_3",
                 "border_edge", "two_way_edge", "minute_of_day", "time_of_day_sin", "week",
                 "day_of_week", "label"]
CORRELATED = ["t_0_density", "delta_1", "delta_2", "delta_3", "time_of_day_sin", "label"]


def frame(spark: SparkSession, data_dir: str, keep_unlabelled: bool = False,
          max_label: float | None = None) -> DataFrame:
    panel = stored_panel(spark, data_dir)
    return ed.forecast_frame(panel, edge_flags(table(spark, data_dir, "road_edges")),
                             max_label=max_label, keep_unlabelled=keep_unlabelled)


def split_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The frame with its chronological 90/10 split, stored once per session."""
    return stored(spark, "forecast_frame_split", data_dir,
                  lambda: prep.chronological_split(frame(spark, data_dir), train=0.9))


def run_density_forecast_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return frame(spark, data_dir).select(*FRAME_COLUMNS)


def run_chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_frame(spark, data_dir).select("edge", "interval_id", "split")


def run_one_hot_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.one_hot_flags(frame(spark, data_dir)).select(
        "edge", "interval_id", "border_slot", "two_way_slot")


def fit_and_score(spark: SparkSession, data_dir: str, name: str, link: str = "identity"):
    data = split_frame(spark, data_dir)
    train = data.filter(F.col("split") == "train")
    test = data.filter(F.col("split") == "test")
    model = ml.fit_forecaster(train, name, link)
    return model, train, test


def _forecast_rows(spark, data_dir, name, link="identity") -> DataFrame:
    model, _, test = fit_and_score(spark, data_dir, name, link)
    return ml.forecast(model, test)


def run_linear_density_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecast_rows(spark, data_dir, "linear")


def run_gaussian_density_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecast_rows(spark, data_dir, "gaussian")


def run_poisson_density_forecast(spark: SparkSession, data_dir: str, link: str = "identity") -> DataFrame:
    return _forecast_rows(spark, data_dir, "poisson", link)


def run_forest_density_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecast_rows(spark, data_dir, "forest")


def run_boosted_density_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return _forecast_rows(spark, data_dir, "boosted")


def forecast_model_path(spark: SparkSession, name: str = "gaussian") -> str:
    return os.path.join(run_dir(spark, "models"), f"density_{name}")


def train_density_forecaster(spark: SparkSession, data_dir: str, name: str = "gaussian",
                             path: str | None = None) -> tuple[DataFrame, str]:
    """Fit on the earliest 90%, save the model, report test metrics."""
    known = name if name in ml.FORECAST_MODELS else "linear"
    path = path or forecast_model_path(spark, known)
    model, train, test = fit_and_score(spark, data_dir, known)
    ml.persist_model(model, path)
    metrics = ev.regression_metrics(ml.forecast(model, test)).first()
    n_train = train.count()
    lines = [f"model\t{known}", f"rmse\t{metrics['rmse']}", f"mse\t{metrics['mse']}",
             f"r2\t{metrics['r2']}", f"mae\t{metrics['mae']}", f"n_train\t{n_train}",
             f"n_test\t{metrics['n']}"]
    stage = model.stages[-1]
    if hasattr(stage, "coefficients"):
        names = ml.feature_names(model)
        lines += [f"coefficient\t{n}\t{v}" for n, v in zip(names, stage.coefficients.toArray())]
        lines.append(f"intercept\t{stage.intercept}")
    write_report(report_lines(spark, lines), path + "_report")
    result = spark.createDataFrame(
        [(known, metrics["rmse"], metrics["mse"], metrics["r2"], metrics["mae"], n_train,
          metrics["n"])],
        "model string, rmse double, mse double, r2 double, mae double, n_train bigint, n_test bigint")
    return result, path


def run_train_density_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_density_forecaster(spark, data_dir, "gaussian")[0]


def slot_frame(spark: SparkSession, data_dir: str, week, day_of_week: int, hour: int,
               minute: int) -> DataFrame:
    """Frame rows of one calendar slot, unlabelled rows included."""
    rows = frame(spark, data_dir, keep_unlabelled=True)
    cond = ((F.col("day_of_week") == day_of_week)
            & (F.floor(F.col("minute_of_day") / 60) == hour)
            & (F.pmod(F.col("minute_of_day"), F.lit(60)) == minute))
    if week is not None:
        cond = cond & (F.col("week") == week)
    return rows.filter(cond)


def slot_density_forecast(spark: SparkSession, data_dir: str, model_dir: str, week=1,
                          day_of_week: int = 3, hour: int = 12, minute: int = 59) -> DataFrame:
    model = ml.load_pipeline(model_dir)
    rows = slot_frame(spark, data_dir, week, day_of_week, hour, minute)
    return model.transform(rows).select("edge", "interval_id", "week", "label", "prediction")


def run_slot_density_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    _, path = train_density_forecaster(spark, data_dir, "gaussian")
    return slot_density_forecast(spark, data_dir, path)


def run_compare_density_forecasters(spark: SparkSession, data_dir: str, k: int = 5,
                                    models=ml.FORECAST_MODELS, at_once: int = 5) -> DataFrame:
    """Fit every model on each interleaved fold of the training period.

    The fits don't depend on each other, so ``at_once`` of them share the cluster;
    the slowest kinds start first.
    """
    data = prep.interleaved_folds(split_frame(spark, data_dir), k).cache()
    test = data.filter(F.col("split") == "test")

    def fit(job: tuple[str, int]) -> list[tuple]:
        name, fold = job
        part = data.filter((F.col("split") == "train") & (F.col("fold") == fold))
        model = ml.fit_forecaster(part, name)
        sets = [("train", part)] + ([("test", test)] if fold == 0 else [])
        return [(name, fold, dataset, *ev.regression_metrics(ml.forecast(model, rows)).select("rmse", "mse", "r2", "mae").first())
                for dataset, rows in sets]

    with ThreadPool(at_once) as pool:
        found = pool.map(inheritable_thread_target(spark)(fit), [(m, f) for m in reversed(models) for f in range(k)], chunksize=1)
    data.unpersist()
    return spark.createDataFrame([row for rows in found for row in rows],
                                 "model string, fold int, dataset string, rmse double, mse double, r2 double, mae double")


def run_linear_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _, _ = fit_and_score(spark, data_dir, "gaussian")
    return ml.linear_model_summary(model)


def run_density_model_fit_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the routing forecast model fits its own training rows."""
    model, train, _ = fit_and_score(spark, data_dir, "gaussian")
    return ev.gaussian_fit_statistics(ml.forecast(model, train), len(model.stages[-1].coefficients) + 1)


def run_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    split = rebalanced(spark, data_dir)
    classifier = ml.fit_classifier(split.filter(F.col("split") == "train"), ml.forest_classifier())
    forest, _, _ = fit_and_score(spark, data_dir, "forest")
    boosted, _, _ = fit_and_score(spark, data_dir, "boosted")
    return (ml.feature_importances(classifier, "forest_vehicle_classifier")
            .unionByName(ml.feature_importances(forest, "forest_density_forecast"))
            .unionByName(ml.feature_importances(boosted, "boosted_density_forecast")))


def run_feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.feature_correlation(frame(spark, data_dir), CORRELATED)


# Expected-result SQL (DuckDB, tables as views).


FRAME_CTE = EDGE_PANEL_CTE + """,
flags AS (
  SELECT DISTINCT id AS edge_id,
         CAST((split_part("from", '_', 1) = split_part("to", '_', 1) AND split_part("from", '_', 1) IN ('12', 'Ashton'))
           OR (split_part("from", '_', 2) = split_part("to", '_', 2) AND split_part("from", '_', 2) IN ('60', '88'))
           AS INTEGER) AS border_edge,
         CAST((split_part("from", '_', 1) = split_part("to", '_', 1) AND split_part("from", '_', 1) IN ('Beacon'))
           OR (split_part("from", '_', 2) = split_part("to", '_', 2) AND split_part("from", '_', 2) IN ('64', '72', '81'))
           AS INTEGER) AS two_way_edge
  FROM road_edges),
labelled AS (
  SELECT p.edge, p.interval_id, p.t_0_density, p.delta_1, p.delta_2, p.delta_3, f.border_edge,
         f.two_way_edge, CAST(60 * p.hour_of_day + p.minute_of_hour AS INTEGER) AS minute_of_day,
         -sin(2 * pi() * (60 * p.hour_of_day + p.minute_of_hour) / 1440) AS time_of_day_sin,
         p.week, p.day_of_week,
         lead(p.t_0_density) OVER (PARTITION BY p.edge ORDER BY p.interval_id) AS label
  FROM panel p JOIN flags f ON f.edge_id = p.edge),
frame AS (
  SELECT * FROM labelled
  WHERE delta_1 IS NOT NULL AND delta_2 IS NOT NULL AND delta_3 IS NOT NULL AND label IS NOT NULL)"""

DENSITY_FORECAST_FRAME_SQL = FRAME_CTE + " SELECT * FROM frame"

CHRONOLOGICAL_SPLIT_SQL = FRAME_CTE + """
SELECT edge, interval_id,
       CASE WHEN row_number() OVER (ORDER BY interval_id, edge) / count(*) OVER () <= 0.9
            THEN 'train' ELSE 'test' END AS split
FROM frame
"""

ONE_HOT_FLAGS_SQL = FRAME_CTE + """,
top_border AS (SELECT border_edge AS v FROM frame GROUP BY border_edge ORDER BY count(*) DESC, border_edge LIMIT 1),
top_two_way AS (SELECT two_way_edge AS v FROM frame GROUP BY two_way_edge ORDER BY count(*) DESC, two_way_edge LIMIT 1)
SELECT edge, interval_id, CAST(border_edge = (SELECT v FROM top_border) AS INTEGER) AS border_slot,
       CAST(two_way_edge = (SELECT v FROM top_two_way) AS INTEGER) AS two_way_slot
FROM frame
"""

FEATURE_CORRELATION_SQL = FRAME_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 "
    f"THEN {'1.0' if a == b else f'corr({a}, {b})'} END AS corr FROM frame"
    for a in CORRELATED for b in CORRELATED)


def run_forecast_error_by_hour(spark: SparkSession, data_dir: str, name: str = "gaussian") -> DataFrame:
    """Test-period error of the routing forecast model per hour of day, to
    show when the forecast is weakest."""
    model, _, test = fit_and_score(spark, data_dir, name)
    scored = (model.transform(test)
              .withColumn("hour", F.floor(F.col("minute_of_day") / 60).cast("int")))
    return ev.regression_metrics(scored, by=["hour"]).select("hour", "n", "rmse", "mse", "r2", "mae")
