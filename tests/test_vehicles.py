"""Per-vehicle queries against expected-result SQL, exact cases and sample laws."""

import pytest
from pyspark.sql import functions as F

from streetflow.operators import vehicles as ve
from streetflow.operators.quality import validate_trace
from streetflow.plans import vehicles
from tests.oracle import assert_matches

TRACE_SCHEMA = ("time long, id string, x double, y double, angle int, type string, speed double, "
                "pos double, lane string, slope int")

CASES = [
    ("run_vehicle_features", vehicles.VEHICLE_FEATURES_SQL),
    ("run_step_speeds", vehicles.STEP_SPEEDS_SQL),
    ("run_turn_counts", vehicles.TURN_COUNTS_SQL),
    ("run_trip_endpoints", vehicles.TRIP_ENDPOINTS_SQL),
    ("run_reported_max_speed", vehicles.REPORTED_MAX_SPEED_SQL),
    ("run_trip_durations", vehicles.TRIP_DURATIONS_SQL),
    ("run_validate_trace", vehicles.VALIDATE_TRACE_SQL),
    ("run_describe_features", vehicles.DESCRIBE_FEATURES_SQL),
    ("run_scaled_features", vehicles.SCALED_FEATURES_SQL),
    ("run_class_counts", vehicles.CLASS_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_vehicle_queries_match_sql(spark, medium_dir, name, sql):
    assert_matches(getattr(vehicles, name)(spark, medium_dir), sql, medium_dir, rel=1e-9, abs_tol=1e-6)


@pytest.mark.parametrize("name,sql", CASES)
def test_vehicle_queries_on_odd_rows(spark, data_root, name, sql):
    d = f"{data_root}/odd"
    assert_matches(getattr(vehicles, name)(spark, d), sql, d, rel=1e-9, abs_tol=1e-6)


def test_step_speed_and_summary(spark):
    trace = spark.createDataFrame([(0, "v", 0.0, 0.0, 90, "Car1", 1.0, 0.0, "a_1tob_1_0", 0),
                                   (2, "v", 0.003, 0.004, 90, "Car1", 1.0, 0.0, "a_1tob_1_0", 0)],
                                  TRACE_SCHEMA)
    speeds = [r.step_speed for r in ve.step_speed(trace).orderBy("time").collect()]
    assert speeds == [0.0, pytest.approx(2.5)]


def test_turns_ignore_diagonal_headings(spark):
    rows = [(t, "v", float(t), 0.0, a, "Car1", 1.0, 0.0, "a_1tob_1_0", 0)
            for t, a in enumerate([90, 45, 90, 30, 0])]
    out = ve.turn_counts(spark.createDataFrame(rows, TRACE_SCHEMA)).collect()
    assert out[0].turnsCount == 1


def test_validation_sends_every_row_somewhere(spark):
    rows = [(1, "a", 0.0, 0.0, 0, "Car1", 1.0, 0.0, "l_1", 0),
            (1, "a", 0.0, 0.0, 0, "Car1", 1.0, 0.0, "l_1", 0),
            (1, "a", 5.0, 0.0, 0, "Car1", 1.0, 0.0, "l_1", 0),
            (2, "a", 0.0, 0.0, 0, "Truck", 1.0, 0.0, "l_1", 0),
            (3, "a", 0.0, 0.0, 0, "Car1", 1.0, None, None, 0)]
    out = validate_trace(spark.createDataFrame(rows, TRACE_SCHEMA))
    status = sorted(r.status for r in out.collect())
    assert status == ["bad_lane", "bad_type", "conflict", "ok"]
