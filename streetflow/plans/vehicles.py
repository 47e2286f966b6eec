"""Vehicle jobs: the feature table, per-vehicle measures, samples and
descriptive statistics of the features."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetflow.functions import draws
from streetflow.operators import prep, summaries
from streetflow.operators import vehicles as ve
from streetflow.operators.quality import validate_trace
from streetflow.plans.common import stored, table
from streetflow.session import run_dir

FEATURE_COLUMNS = ["id", "type", "maxSpeed", "averageSpeed", "hour", "minute",
                   "start_vertex_id", "stop_vertex_id", "turnsCount"]
NUMERIC_FEATURES = ["maxSpeed", "averageSpeed", "hour", "minute", "start_vertex_id",
                    "stop_vertex_id", "turnsCount"]
DISPLAY_FEATURES = ["maxSpeed", "averageSpeed", "turnsCount", "hour"]


def build_vehicle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return ve.vehicle_features(table(spark, data_dir, "positions"),
                               table(spark, data_dir, "road_edges"),
                               table(spark, data_dir, "road_nodes"))


def stored_vehicle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, computed once per session and data folder."""
    return stored(spark, "vehicle_features", data_dir,
                  lambda: build_vehicle_features(spark, data_dir))


def run_vehicle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-vehicle feature table and store it as Parquet."""
    path = os.path.join(run_dir(spark, "vehicle_features"), "features")
    build_vehicle_features(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*FEATURE_COLUMNS)


def run_step_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return ve.step_speed(table(spark, data_dir, "positions"))


def run_trip_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return ve.trip_endpoints(table(spark, data_dir, "positions"), table(spark, data_dir, "road_edges"),
                             table(spark, data_dir, "road_nodes"))


def run_turn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ve.turn_counts(table(spark, data_dir, "positions"))


def run_reported_max_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ve.reported_max_speed(table(spark, data_dir, "positions"))


def run_trip_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ve.trip_durations(table(spark, data_dir, "positions"))


def run_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per class after combining the per-class feature tables."""
    features = stored_vehicle_features(spark, data_dir)
    cars = features.filter(F.col("type") == "Car")
    buses = features.filter(F.col("type") == "Bus")
    return prep.class_counts(cars, buses)


def run_vehicle_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    features = stored_vehicle_features(spark, data_dir)
    return prep.random_split(features.select("id"), "id", (0.8, 0.2), prep.SEED)


def rebalanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with their holdout / train / dropped assignment."""
    return prep.downsample_majority(stored_vehicle_features(spark, data_dir))


def run_rebalance_vehicle_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the natural-balance holdout and the rebalanced training set."""
    split = rebalanced(spark, data_dir)
    base = run_dir(spark, "vehicle_sample")
    split.filter(F.col("split") == "holdout").drop("split").write.mode("overwrite").parquet(
        os.path.join(base, "holdout"))
    split.filter(F.col("split") == "train").drop("split").write.mode("overwrite").parquet(
        os.path.join(base, "train"))
    return split.select("id", "type", "split")


def run_describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.describe_features(stored_vehicle_features(spark, data_dir), NUMERIC_FEATURES)


def run_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.scale_features(stored_vehicle_features(spark, data_dir), DISPLAY_FEATURES)


def run_pca_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.pca_features(stored_vehicle_features(spark, data_dir), DISPLAY_FEATURES, k=3)


def display_sample(features: DataFrame, seed: int = prep.SEED, minority: str = "Bus") -> DataFrame:
    """Mark every minority row and a repeatable draw of the rest with probability
    minority/majority, so both classes show about the same count."""
    ratio = features.agg(
        (F.count_if(F.col("type") == minority)
         / F.greatest(F.count_if(F.col("type") != minority), F.lit(1))).alias("_p"))
    u = draws.uniform(seed, "display_sample", F.col("id"))
    return (features.crossJoin(ratio)
            .withColumn("_keep", (F.col("type") == minority) | (u < F.col("_p"))).drop("_p"))


def run_class_feature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    features = display_sample(stored_vehicle_features(spark, data_dir))
    return summaries.class_histogram(features, DISPLAY_FEATURES, "_keep", bins=10)


def run_validate_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean trace and the quarantined rows; return the clean rows."""
    checked = validate_trace(table(spark, data_dir, "positions"))
    base = run_dir(spark, "validated_trace")
    checked.write.mode("overwrite").partitionBy("status").parquet(os.path.join(base, "rows"))
    stored_rows = spark.read.parquet(os.path.join(base, "rows"))
    (stored_rows.groupBy("status").count().coalesce(1)
     .write.mode("overwrite").option("header", "true").csv(os.path.join(base, "status_counts")))
    cols = ["time", "id", "x", "y", "angle", "type", "speed", "pos", "lane", "slope", "status"]
    return stored_rows.filter(F.col("status") == "ok").select(*cols)


# Expected-result SQL (DuckDB, tables as views).
ONE_ROW_PER_SECOND_CTE = """dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id, time
                                 ORDER BY lane ASC NULLS LAST, x, y, angle, type) AS rn
    FROM positions) WHERE rn = 1)"""

STEPS_CTE = ONE_ROW_PER_SECOND_CTE + """,
diffs AS (
  SELECT *, round(x - lag(x) OVER w, 6) AS dx, round(y - lag(y) OVER w, 6) AS dy,
         time - lag(time) OVER w AS dt
  FROM dedup WINDOW w AS (PARTITION BY id ORDER BY time)),
steps AS (
  SELECT *, CASE WHEN dt IS NULL OR dt = 0 THEN 0.0 ELSE 1000 * sqrt(dx * dx + dy * dy) / dt END AS step_speed
  FROM diffs)"""

STEP_SPEEDS_SQL = "WITH " + STEPS_CTE + " SELECT id, time, dx, dy, dt, step_speed FROM steps"

TURNS_CTE = """right_angles AS (
  SELECT id, angle, lag(angle) OVER (PARTITION BY id ORDER BY time) AS prev
  FROM dedup WHERE angle IN (0, 90, 180, 270)),
turns AS (
  SELECT id, sum(CASE WHEN prev IS NOT NULL AND prev <> angle THEN 1 ELSE 0 END) AS n FROM right_angles
  GROUP BY id)"""

TURN_COUNTS_SQL = "WITH " + ONE_ROW_PER_SECOND_CTE + ", " + TURNS_CTE + """
SELECT v.id, CAST(coalesce(t.n, 0) AS BIGINT) AS turnsCount
FROM (SELECT DISTINCT id FROM positions) v LEFT JOIN turns t USING (id)
"""

GRAPH_CTE = """vertices AS (
  SELECT id, CAST(row_number() OVER (ORDER BY x, y, id) - 1 AS BIGINT) AS vertex_id FROM road_nodes),
graph AS (
  SELECT DISTINCT e.id AS edge_id, a.vertex_id AS from_vertex_id, b.vertex_id AS to_vertex_id
  FROM road_edges e JOIN vertices a ON a.id = e."from" JOIN vertices b ON b.id = e."to")"""

VEHICLE_FEATURES_SQL = "WITH " + STEPS_CTE + ", " + TURNS_CTE + ", " + GRAPH_CTE + """,
agg AS (
  SELECT id, max(step_speed) AS maxSpeed, round(avg(step_speed), 6) AS averageSpeed,
         min(time) AS t_first, max(time) AS t_last
  FROM steps GROUP BY id),
ends AS (
  SELECT a.*, f.type AS raw_type,
         gs.from_vertex_id AS sv, ge.to_vertex_id AS ev
  FROM agg a
  JOIN dedup f ON f.id = a.id AND f.time = a.t_first
  JOIN dedup l ON l.id = a.id AND l.time = a.t_last
  LEFT JOIN graph gs ON gs.edge_id = regexp_replace(f.lane, '_[0-9]+$', '')
  LEFT JOIN graph ge ON ge.edge_id = regexp_replace(l.lane, '_[0-9]+$', '')),
bus_starts AS (SELECT DISTINCT sv FROM ends WHERE raw_type = 'Bus' AND sv IS NOT NULL),
bus_stops AS (SELECT DISTINCT ev FROM ends WHERE raw_type = 'Bus' AND ev IS NOT NULL)
SELECT e.id, CASE WHEN e.raw_type = 'Bus' THEN 'Bus' ELSE 'Car' END AS type, e.maxSpeed, e.averageSpeed,
       CAST((e.t_first % 86400) // 3600 AS INTEGER) AS hour, CAST((e.t_first % 3600) // 60 AS INTEGER) AS minute,
       CASE WHEN e.sv IN (SELECT sv FROM bus_starts) THEN e.sv ELSE 9999 END AS start_vertex_id,
       CASE WHEN e.ev IN (SELECT ev FROM bus_stops) THEN e.ev ELSE 9999 END AS stop_vertex_id,
       CAST(coalesce(t.n, 0) AS BIGINT) AS turnsCount
FROM ends e LEFT JOIN turns t USING (id)
WHERE e.sv IS NOT NULL AND e.ev IS NOT NULL
"""

TRIP_ENDPOINTS_SQL = "WITH " + GRAPH_CTE + """,
firsts AS (
  SELECT id, regexp_replace(lane, '_[0-9]+$', '') AS first_edge FROM (
    SELECT id, lane, row_number() OVER (PARTITION BY id ORDER BY time, lane ASC NULLS LAST) AS rn
    FROM positions) WHERE rn = 1),
lasts AS (
  SELECT id, regexp_replace(lane, '_[0-9]+$', '') AS last_edge FROM (
    SELECT id, lane, row_number() OVER (PARTITION BY id ORDER BY time DESC, lane DESC NULLS LAST) AS rn
    FROM positions) WHERE rn = 1)
SELECT f.id, f.first_edge, l.last_edge, a.from_vertex_id AS start_vertex_id, b.to_vertex_id AS stop_vertex_id
FROM firsts f JOIN lasts l USING (id)
JOIN graph a ON a.edge_id = f.first_edge JOIN graph b ON b.edge_id = l.last_edge
"""

REPORTED_MAX_SPEED_SQL = "SELECT id, type, max(speed) AS max_speed FROM positions GROUP BY id, type"

TRIP_DURATIONS_SQL = """
SELECT id, min(time) AS first_time, max(time) AS last_time, max(time) - min(time) AS duration
FROM positions GROUP BY id
"""

VALIDATE_TRACE_SQL = """
WITH d AS (SELECT DISTINCT * FROM positions),
good AS (SELECT * FROM d WHERE lane IS NOT NULL
         AND type IN ('Car1', 'Car2', 'Car3', 'Bus', 'DEFAULT_VEHTYPE')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id, time ORDER BY lane, x, y, angle, speed, pos, type, slope) AS rn
  FROM good)
SELECT time, id, x, y, angle, type, speed, pos, lane, slope, 'ok' AS status FROM ranked WHERE rn = 1
"""

_FEATURES_CTE = "WITH features AS (" + VEHICLE_FEATURES_SQL + ")"

DESCRIBE_FEATURES_SQL = _FEATURES_CTE + """,
long AS (
  UNPIVOT (SELECT CAST(maxSpeed AS DOUBLE) AS maxSpeed, CAST(averageSpeed AS DOUBLE) AS averageSpeed,
                  CAST(hour AS DOUBLE) AS hour, CAST(minute AS DOUBLE) AS minute,
                  CAST(start_vertex_id AS DOUBLE) AS start_vertex_id,
                  CAST(stop_vertex_id AS DOUBLE) AS stop_vertex_id, CAST(turnsCount AS DOUBLE) AS turnsCount
           FROM features)
  ON maxSpeed, averageSpeed, hour, minute, start_vertex_id, stop_vertex_id, turnsCount
  INTO NAME feature VALUE value)
SELECT feature, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS stddev,
       min(value) AS min, max(value) AS max
FROM long GROUP BY feature
"""

SCALED_FEATURES_SQL = _FEATURES_CTE + """,
sd AS (SELECT stddev_samp(maxSpeed) AS a, stddev_samp(averageSpeed) AS b, stddev_samp(turnsCount) AS c,
              stddev_samp(hour) AS d FROM features)
SELECT id, CASE WHEN coalesce(a, 0) = 0 THEN 0.0 ELSE maxSpeed / a END AS maxSpeed,
       CASE WHEN coalesce(b, 0) = 0 THEN 0.0 ELSE averageSpeed / b END AS averageSpeed,
       CASE WHEN coalesce(c, 0) = 0 THEN 0.0 ELSE turnsCount / c END AS turnsCount,
       CASE WHEN coalesce(d, 0) = 0 THEN 0.0 ELSE hour / d END AS hour
FROM features CROSS JOIN sd
"""

CLASS_COUNTS_SQL = _FEATURES_CTE + """
SELECT type, count(*) AS vehicles, count(*) / sum(count(*)) OVER () AS share FROM features GROUP BY type
"""
