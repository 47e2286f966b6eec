"""Routing jobs: least-congested routes under observed or forecast density."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetflow.operators import metrics as ev
from streetflow.operators import routing as ro
from streetflow.operators.network import index_nodes
from streetflow.plans.common import table
from streetflow.plans.forecast import fit_and_score, frame, slot_density_forecast, train_density_forecaster
from streetflow.plans.panel import stored_panel
from streetflow.session import run_dir, work_dir
from streetflow.sources.files import read_edge_weights, report_lines, write_csv, write_report

# Default route of the registered jobs: south-west corner to an inner node
# in the north-east, at 08:00 on the second day.
DEFAULT_SOURCE = "12_60"
DEFAULT_SINK = "Beacon_80"
DEFAULT_INTERVAL = 128


def _graph(spark: SparkSession, data_dir: str):
    return table(spark, data_dir, "road_edges"), table(spark, data_dir, "road_nodes")


def _vertex(nodes: DataFrame, node_id: str) -> int:
    v = ro.vertex_of(nodes, node_id)
    if v is None:
        raise ValueError(f"unknown node {node_id}")
    return v


def panel_weights(panel: DataFrame, interval_ids=None) -> DataFrame:
    """Per-slot edge weights from the panel: the interval's density."""
    rows = panel if interval_ids is None else panel.filter(F.col("interval_id").isin(*interval_ids))
    return rows.select(F.col("interval_id").alias("slot"), "edge", F.col("t_0_density").alias("weight"))


def observed_shortest_path(spark: SparkSession, data_dir: str, interval_id: int = DEFAULT_INTERVAL,
                           source: str = DEFAULT_SOURCE, sink: str = DEFAULT_SINK) -> DataFrame:
    work_dir(spark)
    edges, nodes = _graph(spark, data_dir)
    weights = panel_weights(stored_panel(spark, data_dir), [interval_id])
    slots = spark.createDataFrame([(int(interval_id),)], "slot bigint")
    weighted = ro.weight_edges(weights, edges, nodes)
    route = ro.shortest_path(weighted, _vertex(nodes, source), _vertex(nodes, sink), slots)
    return route.select(F.lit(source).alias("source"), F.lit(sink).alias("sink"), "path",
                        F.col("hops").cast("int").alias("hops"), "cost")


def run_observed_shortest_path(spark: SparkSession, data_dir: str) -> DataFrame:
    return observed_shortest_path(spark, data_dir)


def shortest_distances(spark: SparkSession, data_dir: str, interval_id: int = DEFAULT_INTERVAL,
                       source: str = DEFAULT_SOURCE) -> DataFrame:
    work_dir(spark)
    edges, nodes = _graph(spark, data_dir)
    weights = panel_weights(stored_panel(spark, data_dir), [interval_id])
    weighted = ro.weight_edges(weights, edges, nodes)
    sources = spark.createDataFrame([(int(interval_id), _vertex(nodes, source))],
                                    "slot bigint, source_vertex bigint")
    dist = ro.shortest_distances(weighted, sources, paths_to=[])
    return (index_nodes(nodes).select(F.col("id").alias("node_id"), "vertex_id")
            .join(dist.select(F.col("vertex").alias("vertex_id"), F.col("cost").alias("distance"),
                              F.col("hops").cast("int").alias("hops"),
                              F.col("parent").alias("parent_vertex_id")), "vertex_id", "left")
            .select("node_id", "vertex_id", "distance", "hops", "parent_vertex_id"))


def run_shortest_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    return shortest_distances(spark, data_dir)


def run_shortest_paths_by_slot(spark: SparkSession, data_dir: str, source: str = DEFAULT_SOURCE,
                               sink: str = DEFAULT_SINK) -> DataFrame:
    """The least-congested route for every interval of the panel, all
    intervals relaxed together."""
    work_dir(spark)
    edges, nodes = _graph(spark, data_dir)
    panel = stored_panel(spark, data_dir)
    weighted = ro.weight_edges(panel_weights(panel), edges, nodes)
    slots = panel.select(F.col("interval_id").alias("slot")).distinct()
    route = ro.shortest_path(weighted, _vertex(nodes, source), _vertex(nodes, sink), slots)
    return route.select(F.col("slot").alias("interval_id"), "path",
                        F.col("hops").cast("int").alias("hops"), "cost")


def routes_from_weight_file(spark: SparkSession, weights_path: str, edges: DataFrame, nodes: DataFrame, out_path: str,
                            source_vertex: int = 0, sink_vertex: int = 8) -> DataFrame:
    """The best route for every timestamp of an edge-weight file (see ``read_edge_weights``).

    An edge without a usable weight can't be used at that time; of several weights
    the least counts.  Timestamps and routes are also written as header CSV.
    """
    work_dir(spark)
    rows = read_edge_weights(spark, weights_path).withColumnRenamed("timestamp", "slot")
    least = rows.groupBy("slot", "edge").agg(F.min("weight").alias("weight"))
    weighted = ro.weight_edges(least, edges, nodes, default=None)
    route = ro.shortest_path(weighted, source_vertex, sink_vertex, rows.select("slot").distinct())
    result = route.select(F.col("slot").alias("timestamp"), "path", F.col("hops").cast("int").alias("hops"), "cost")
    write_csv(result.select("timestamp", "path"), out_path)
    return result


def forecast_route_recommendation(spark: SparkSession, data_dir: str, week=1, day_of_week: int = 3,
                                  hour: int = 12, minute: int = 59, source: str = DEFAULT_SOURCE,
                                  sink: str = DEFAULT_SINK, model_dir: str | None = None) -> DataFrame:
    """Best route under predicted densities beside the best under true ones.

    Loads the saved forecast model (training one first when none is given),
    writes both routes with their costs and the slot's forecast metrics.
    """
    work_dir(spark)
    if model_dir is None:
        _, model_dir = train_density_forecaster(spark, data_dir, "gaussian")
    edges, nodes = _graph(spark, data_dir)
    scored = slot_density_forecast(spark, data_dir, model_dir, week, day_of_week, hour, minute).cache()
    scenarios = scored.select("edge", "interval_id", F.col("prediction").alias("predicted"),
                              F.col("label").alias("actual")).unpivot(
        ["edge", "interval_id"], ["predicted", "actual"], "scenario", "weight")
    best_per_edge = (scenarios.groupBy("scenario", "edge")
                     .agg(F.min("weight").alias("weight"))
                     .withColumnRenamed("scenario", "slot"))
    weighted = ro.weight_edges(best_per_edge, edges, nodes, default=None)
    slots = spark.createDataFrame([("predicted",), ("actual",)], "slot string")
    route = ro.shortest_path(weighted, _vertex(nodes, source), _vertex(nodes, sink), slots)
    result = route.select(F.col("slot").alias("scenario"), "path",
                          F.col("hops").cast("int").alias("hops"), "cost").cache()
    base = run_dir(spark, "route_recommendation")
    metrics = ev.regression_metrics(scored.filter(F.col("label").isNotNull())).first()
    lines = [f"{r['scenario']}\t{r['cost']}\t{r['hops']}\t{r['path']}" for r in result.collect()]
    if metrics is not None:
        lines += [f"rmse\t{metrics['rmse']}", f"r2\t{metrics['r2']}", f"mae\t{metrics['mae']}"]
    write_report(report_lines(spark, lines), os.path.join(base, "routes"))
    return result


def run_forecast_route_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_route_recommendation(spark, data_dir)


def route_cost_comparison(spark: SparkSession, data_dir: str, day: int = 3, source: str = DEFAULT_SOURCE,
                          sink: str = DEFAULT_SINK) -> DataFrame:
    """For every interval of one day: the best route under forecast densities,
    the best under true densities, and what the forecast route really costs.

    All (interval, scenario) graphs are searched together, one slot each.
    ``regret`` is the true cost of the forecast route minus the best true cost.
    """
    work_dir(spark)
    edges, nodes = _graph(spark, data_dir)
    model, _, _ = fit_and_score(spark, data_dir, "gaussian")
    per_day = 86400 // 900
    rows = (frame(spark, data_dir, keep_unlabelled=True)
            .filter((F.col("interval_id") >= day * per_day) & (F.col("interval_id") < (day + 1) * per_day)))
    scored = model.transform(rows).select("edge", "interval_id", "prediction", "label").cache()
    scenarios = scored.select("edge", "interval_id", F.col("prediction").alias("predicted"),
                              F.col("label").alias("actual")).unpivot(
        ["edge", "interval_id"], ["predicted", "actual"], "scenario", "weight")
    weights = scenarios.select(F.concat_ws(":", F.col("interval_id").cast("string"), "scenario").alias("slot"),
                               "edge", "weight")
    weighted = ro.weight_edges(weights, edges, nodes, default=None)
    slots = weights.select("slot").distinct()
    routes = (ro.shortest_path(weighted, _vertex(nodes, source), _vertex(nodes, sink), slots)
              .withColumn("interval_id", F.split_part("slot", F.lit(":"), F.lit(1)).cast("long"))
              .withColumn("scenario", F.split_part("slot", F.lit(":"), F.lit(2))))
    predicted = routes.filter(F.col("scenario") == "predicted").select(
        "interval_id", F.col("path").alias("predicted_path"), F.col("cost").alias("predicted_cost"))
    actual = routes.filter(F.col("scenario") == "actual").select(
        "interval_id", F.col("path").alias("actual_path"), F.col("cost").alias("actual_cost"))
    true_weights = scored.select("interval_id", "edge", ro.non_negative(F.col("label")).alias("w"))
    realised = (predicted.select("interval_id", F.explode(F.split("predicted_path", " ")).alias("edge"))
                .join(true_weights, ["interval_id", "edge"], "left")
                .groupBy("interval_id")
                # Unknown as long as any edge's true density is.
                .agg(F.when(F.count("w") == F.count("*"), F.sum("w")).alias("predicted_route_true_cost")))
    return (predicted.join(actual, "interval_id", "full").join(realised, "interval_id", "left")
            .withColumn("regret", F.col("predicted_route_true_cost") - F.col("actual_cost"))
            .select("interval_id", "predicted_path", "predicted_cost", "actual_path", "actual_cost",
                    "predicted_route_true_cost", "regret"))


def run_route_cost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_cost_comparison(spark, data_dir)
