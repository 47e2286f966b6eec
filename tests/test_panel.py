"""The edge congestion panel and its summaries against expected-result SQL."""

import pytest
from pyspark.sql import functions as F

from streetflow.operators import edges as ed
from streetflow.operators.network import edge_geometry
from streetflow.plans import panel
from tests.oracle import assert_matches


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_edge_features_matches_sql(spark, data_root, sf):
    d = f"{data_root}/{sf}"
    assert_matches(panel.run_edge_features(spark, d), panel.EDGE_FEATURES_SQL, d)


def test_hourly_panel_matches_sql(spark, small_dir):
    assert_matches(panel.run_edge_features_hourly(spark, small_dir), panel.EDGE_FEATURES_HOURLY_SQL, small_dir)


def test_edge_features_on_odd_rows(spark, data_root):
    d = f"{data_root}/odd"
    assert_matches(panel.run_edge_features(spark, d), panel.EDGE_FEATURES_SQL, d)


@pytest.mark.parametrize("name,sql", [
    ("run_edge_second_occupancy", panel.EDGE_SECOND_OCCUPANCY_SQL),
    ("run_slice_time", panel.SLICE_TIME_SQL),
    ("run_interval_averages", panel.INTERVAL_AVERAGES_SQL),
    ("run_summary_statistics", panel.EDGE_AVERAGES_SQL),
    ("run_avenue_series", panel.AVENUE_SERIES_SQL),
    ("run_street_series", panel.STREET_SERIES_SQL),
    ("run_measure_histogram", panel.MEASURE_HISTOGRAM_SQL),
    ("run_log_density_histogram", panel.LOG_DENSITY_HISTOGRAM_SQL),
])
def test_panel_queries_match_sql(spark, small_dir, name, sql):
    assert_matches(getattr(panel, name)(spark, small_dir), sql, small_dir, rel=1e-7, abs_tol=1e-9)


def test_panel_rows_are_edges_times_intervals(spark, small_dir):
    out = panel.run_edge_features(spark, small_dir)
    edges = out.select("edge").distinct().count()
    span = out.agg(F.max("interval_id") - F.min("interval_id") + 1).first()[0]
    assert out.count() == edges * span


def test_each_second_of_a_vehicle_counts_once_in_its_interval(spark):
    rows = [(t, "c", "Car1", f"a_1tob_1_{lane}") for t in range(80, 100) for lane in (0, 1)] + [(95, "b", "Bus", "a_1tob_1_0")] * 2
    trace = spark.createDataFrame(rows, "time long, id string, type string, lane string")
    geometry = spark.createDataFrame([("a_1tob_1",)], "edge_id string")
    found = ed.interval_counts(trace, geometry, delta=90).orderBy("interval_id")
    assert [tuple(r) for r in found.select("interval_id", "tot_car1_count", "tot_bus_count", "tot_vehicle_count").collect()] == [
        (0, 10, 0, 40), (1, 10, 1, 55)]


def test_second_grain_sums_to_interval_density(spark):
    trace = spark.createDataFrame(
        [(t, "c", 10.0, 0.0, 90, "Car1", 1.0, 1.0, "a_1tob_1_0", 0) for t in range(0, 10)]
        + [(t, "b", 10.0, 0.0, 90, "Bus", 1.0, 1.0, "a_1tob_1_0", 0) for t in range(0, 4)],
        "time long, id string, x double, y double, angle int, type string, speed double, "
        "pos double, lane string, slope int")
    nodes = spark.createDataFrame([("a_1", 0.0, 0.0, "p"), ("b_1", 200.0, 0.0, "p")],
                                  "id string, x double, y double, type string")
    edges = spark.createDataFrame([("a_1", "b_1", "a_1tob_1", "2L25")],
                                  "from string, to string, id string, type string")
    out = ed.edge_features(trace, edges, nodes).collect()
    assert len(out) == 1
    assert out[0]["tot_vehicle_count"] == 100 and out[0]["t_0_density"] == 0.25
    occ = ed.edge_occupancy(trace, edges, nodes)
    filled = ed.fill_edge_gaps(occ, edge_geometry(edges, nodes), 0, 899)
    assert filled.count() == 900
    assert filled.agg(F.sum("density")).first()[0] == pytest.approx(0.25)


def test_calendar_of_interval_last_second(spark):
    df = spark.createDataFrame([(0,), (672,)], "interval_id long")
    rows = ed.with_interval_calendar(df).orderBy("interval_id").collect()
    assert [(r.week, r.day_of_week, r.hour_of_day, r.minute_of_hour) for r in rows] == [
        (0, 0, 0, 14), (1, 0, 0, 14)]


def test_density_deltas_and_label(spark):
    df = spark.createDataFrame([("e", i, float(d)) for i, d in enumerate([1, 3, 6, 10, 15])],
                               "edge string, interval_id long, t_0_density double")
    deltas = ed.density_deltas(df).withColumns({"hour_of_day": F.lit(0), "minute_of_hour": F.lit(14),
                                                "week": F.lit(0), "day_of_week": F.lit(0),
                                                "tot_vehicle_count": F.lit(0)})
    flags = spark.createDataFrame([("e", 0, 1)], "edge_id string, border_edge int, two_way_edge int")
    rows = ed.forecast_frame(deltas, flags).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.t_0_density, r.delta_1, r.delta_2, r.delta_3, r.label) == (10, 4, 7, 9, 15)


@pytest.mark.parametrize("query, sql", [(panel.run_edge_occupancy_spans, panel.EDGE_OCCUPANCY_SPANS_SQL),
                                        (panel.run_edge_seconds_window, panel.EDGE_SECONDS_WINDOW_SQL)])
def test_occupancy_by_the_second_matches_sql(spark, data_root, query, sql):
    for name in ("sf0.001", "odd"):
        assert_matches(query(spark, f"{data_root}/{name}"), sql, f"{data_root}/{name}")


def test_seconds_add_up_to_the_interval(spark, small_dir):
    seconds = panel.run_edge_seconds_window(spark, small_dir).groupBy("edge").agg(F.sum("density").alias("s"))
    interval = panel.run_edge_features(spark, small_dir).filter(F.col("interval_id") == panel.DEFAULT_WINDOW[0] // 900)
    both = interval.join(seconds, "edge", "left")
    assert both.count() == interval.count() and both.filter("t_0_density > 0").count() > 0
    assert both.filter("s IS NULL OR abs(s - t_0_density) > 1e-9").count() == 0
