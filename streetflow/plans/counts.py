"""Traffic-count jobs: from raw roadside counts to arrival rates, smoothed
profiles and expected demand at the grid's source intersections."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetflow.functions.sizing import broadcast_if_small
from streetflow.operators import counts as tc
from streetflow.operators.network import node_roles, node_sides
from streetflow.plans.common import table
from streetflow.plans.network import NODE_ROLES_SQL
from streetflow.session import run_dir
from streetflow.sources.files import report_lines, write_report


def _raw(spark, data_dir):
    return table(spark, data_dir, "count_records"), table(spark, data_dir, "count_stations")


def run_clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tc.clean_counts(*_raw(spark, data_dir))


def run_latest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tc.latest_counts(*_raw(spark, data_dir))


def run_typed_counts_drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed count rows; the number of dropped malformed rows is reported."""
    good, bad = tc.typed_counts(table(spark, data_dir, "count_records"))
    base = run_dir(spark, "typed_counts")
    good.write.mode("overwrite").parquet(os.path.join(base, "rows"))
    dropped = bad.count()
    write_report(report_lines(spark, [f"dropped_malformed_rows\t{dropped}"]),
                 os.path.join(base, "report"))
    return spark.read.parquet(os.path.join(base, "rows"))


def rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return tc.arrival_rates(*_raw(spark, data_dir))


def run_traffic_count_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival rates, written ordered by node, direction and time."""
    path = os.path.join(run_dir(spark, "count_rates"), "rates")
    ordered = rates(spark, data_dir).orderBy("node_id", "direction", "year", "month", "day",
                                             "hour", "minute")
    ordered.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_slot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return tc.slot_coverage(rates(spark, data_dir))


def run_node_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return tc.node_rates(rates(spark, data_dir))


def source_coverage(roles: DataFrame, per_node: DataFrame) -> DataFrame:
    """Source nodes without counts per side (north and south claim corners)."""
    sources = node_sides(roles.filter(F.col("role").isin("source", "source_sink"))
                         .select("id", "vertex_id"), corners="south_north")
    counted = per_node.select(F.col("node_id").cast("long").alias("vertex_id")).distinct()
    flagged = sources.join(counted.withColumn("_counted", F.lit(True)), "vertex_id", "left")
    missing = F.col("_counted").isNull()
    return (flagged.groupBy("side")
            .agg(F.count_if(missing).alias("missing"), F.count(F.lit(1)).alias("total"),
                 F.array_sort(F.collect_list(F.when(missing, F.col("vertex_id")))).alias("missing_nodes")))


def run_source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    roles = node_roles(table(spark, data_dir, "road_nodes"), table(spark, data_dir, "road_edges"))
    return source_coverage(roles, tc.node_rates(rates(spark, data_dir)))


def smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    return tc.smooth_rates(tc.node_rates(rates(spark, data_dir)), table(spark, data_dir, "rate_groups"))


def run_smooth_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return smoothed(spark, data_dir)


def run_relative_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return tc.relative_rates(smoothed(spark, data_dir))


def run_expected_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return tc.expected_demand(tc.relative_rates(smoothed(spark, data_dir)),
                              table(spark, data_dir, "weekday_profile"))


def run_expected_source_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected demand restricted to the grid's source intersections."""
    demand = tc.expected_demand(tc.relative_rates(smoothed(spark, data_dir)),
                                table(spark, data_dir, "weekday_profile"))
    roles = node_roles(table(spark, data_dir, "road_nodes"), table(spark, data_dir, "road_edges"))
    sources = roles.filter(F.col("role").isin("source", "source_sink")).select(
        F.col("vertex_id").cast("int").alias("node_id"), F.col("id").alias("node"), "side")
    return demand.join(broadcast_if_small(sources), "node_id").select(
        "node_id", "node", "side", "weekday", "totalmin", "expected")


# Expected-result SQL (DuckDB, tables as views).
TRIMMED_CTE = """trimmed AS (
  SELECT trim(rc_station) AS rc_station, trim(year) AS year, trim(month) AS month, trim(day) AS day,
         trim(day_of_week) AS day_of_week, trim(collection_interval) AS collection_interval,
         trim(data_interval) AS data_interval, trim(class_f2) AS class_f2, trim(class_f4) AS class_f4,
         trim(source_file) AS source_file
  FROM count_records),
known AS (
  SELECT *, TRY_CAST(regexp_extract(source_file, '([0-9]+)', 1) AS INTEGER) AS file_year FROM trimmed
  WHERE rc_station IN (SELECT rc_station FROM count_stations)),
newest AS (
  SELECT k.* FROM known k JOIN (SELECT rc_station, max(file_year) AS ny FROM known GROUP BY rc_station) m
  ON m.rc_station = k.rc_station AND k.file_year = m.ny)"""

NINE = ("rc_station, year, month, day, day_of_week, collection_interval, data_interval, "
        "class_f2, class_f4")

CLEAN_COUNTS_SQL = f"WITH {TRIMMED_CTE} SELECT DISTINCT {NINE} FROM known"

LATEST_COUNTS_SQL = f"WITH {TRIMMED_CTE} SELECT DISTINCT {NINE}, file_year FROM newest"

TYPED_COUNTS_SQL = f"""WITH {TRIMMED_CTE}
SELECT rc_station, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
       CAST(day AS INTEGER) AS day, CAST(day_of_week AS INTEGER) AS day_of_week,
       CAST(collection_interval AS INTEGER) AS collection_interval, data_interval,
       CAST(class_f2 AS INTEGER) AS class_f2, CAST(class_f4 AS INTEGER) AS class_f4, source_file
FROM trimmed
WHERE regexp_full_match(year, '[+-]?[0-9]+') AND regexp_full_match(month, '[+-]?[0-9]+')
  AND regexp_full_match(day, '[+-]?[0-9]+') AND regexp_full_match(day_of_week, '[+-]?[0-9]+')
  AND regexp_full_match(collection_interval, '[+-]?[0-9]+') AND regexp_full_match(class_f2, '[+-]?[0-9]+')
  AND regexp_full_match(class_f4, '[+-]?[0-9]+') AND regexp_full_match(data_interval, '[0-9]+[.][0-9]+')
"""

RATES_CTE = TRIMMED_CTE + f""",
kept AS (
  SELECT DISTINCT {NINE} FROM newest
  WHERE regexp_full_match(class_f2, '[0-9]+') AND regexp_full_match(class_f4, '[0-9]+')),
rates AS (
  SELECT s.node_id, k.rc_station, s.direction, TRY_CAST(k.year AS INTEGER) AS year,
         TRY_CAST(k.month AS INTEGER) AS month, TRY_CAST(k.day AS INTEGER) AS day,
         TRY_CAST(k.day_of_week AS INTEGER) AS day_of_week,
         TRY_CAST(split_part(k.data_interval, '.', 1) AS INTEGER) AS hour,
         CASE TRY_CAST(split_part(k.data_interval, '.', 2) AS INTEGER)
              WHEN 1 THEN 0 WHEN 2 THEN 15 WHEN 3 THEN 30 ELSE 45 END AS minute,
         CAST(ceil(CAST(k.class_f2 AS BIGINT) / s.segment_length) AS BIGINT) AS car_rate,
         CAST(ceil(CAST(k.class_f4 AS BIGINT) / s.segment_length) AS BIGINT) AS bus_rate
  FROM kept k JOIN count_stations s ON s.rc_station = k.rc_station),
node_rates AS (
  SELECT node_id, year, month, day, hour, minute,
         CAST(trunc(coalesce(avg(5 * car_rate), 0)) AS BIGINT) AS lambda_car
  FROM rates GROUP BY node_id, year, month, day, hour, minute)"""

TRAFFIC_COUNT_RATES_SQL = f"WITH {RATES_CTE} SELECT * FROM rates"

SLOT_COVERAGE_SQL = f"""WITH {RATES_CTE}
SELECT hour, minute, count(DISTINCT node_id) AS nodes FROM rates GROUP BY hour, minute"""

NODE_RATES_SQL = f"WITH {RATES_CTE} SELECT * FROM node_rates"

SMOOTH_CTE = RATES_CTE + """,
grouped AS (
  SELECT n.*, coalesce(g.simgrouping, 'sgrp_' || CAST(n.node_id AS VARCHAR)) AS grp
  FROM node_rates n LEFT JOIN rate_groups g USING (node_id)),
per_node AS (
  SELECT node_id, grp, (hour - 1) * 60 + minute AS totalmin, avg(lambda_car) AS m
  FROM grouped GROUP BY node_id, grp, hour, minute),
per_group AS (SELECT grp, totalmin, avg(m) AS gm FROM per_node GROUP BY grp, totalmin),
profile AS (
  SELECT grp, totalmin,
         round_even(avg(gm) OVER (PARTITION BY grp ORDER BY totalmin ROWS BETWEEN 3 PRECEDING AND CURRENT ROW), 2)
         AS rate
  FROM per_group),
smoothed AS (
  SELECT m.node_id, m.grp AS simgrouping, CAST(p.totalmin AS INTEGER) AS totalmin, p.rate
  FROM (SELECT DISTINCT node_id, grp FROM per_node) m JOIN profile p USING (grp)),
relative AS (
  SELECT s.node_id, s.totalmin, s.rate, a.slot_mean, s.rate - a.slot_mean AS diff,
         CASE WHEN a.slot_mean <> 0 THEN s.rate / a.slot_mean END AS ratio
  FROM smoothed s JOIN (SELECT totalmin, avg(rate) AS slot_mean FROM smoothed GROUP BY totalmin) a
  USING (totalmin))"""

SMOOTH_RATES_SQL = f"WITH {SMOOTH_CTE} SELECT * FROM smoothed"

RELATIVE_RATES_SQL = f"WITH {SMOOTH_CTE} SELECT * FROM relative"

EXPECTED_DEMAND_SQL = f"""WITH {SMOOTH_CTE},
factors AS (
  UNPIVOT weekday_profile ON weekday_0, weekday_1, weekday_2, weekday_3, weekday_4, weekday_5, weekday_6
  INTO NAME wname VALUE factor)
SELECT r.node_id, CAST(regexp_extract(f.wname, '([0-9]+)$', 1) AS INTEGER) AS weekday, r.totalmin,
       r.ratio * f.factor * 15.0 AS expected
FROM relative r JOIN factors f ON f.minute_of_day = r.totalmin
WHERE r.ratio IS NOT NULL
"""

SOURCE_COVERAGE_SQL = f"""WITH roles AS ({NODE_ROLES_SQL}),
counted AS ({NODE_RATES_SQL}),
sources AS (
  SELECT id, vertex_id,
         CASE WHEN split_part(id, '_', 2) = '60' THEN 'south' WHEN split_part(id, '_', 2) = '88' THEN 'north'
              WHEN split_part(id, '_', 1) = '12' THEN 'west' WHEN split_part(id, '_', 1) = 'Ashton' THEN 'east'
         END AS side,
         vertex_id NOT IN (SELECT node_id FROM counted) AS missing
  FROM roles WHERE role IN ('source', 'source_sink'))
SELECT side, count(*) FILTER (WHERE missing) AS missing, count(*) AS total,
       coalesce(list_sort(list(vertex_id) FILTER (WHERE missing)), []) AS missing_nodes
FROM sources GROUP BY side
"""
