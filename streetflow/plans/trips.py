"""Trip jobs: demand between intersections, travel times, and how the trace
compares with the plan and with roadside counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetflow.operators import cube, jams, matching, trips
from streetflow.operators.counts import counts_by_node
from streetflow.plans.common import table
from streetflow.plans.counts import RATES_CTE
from streetflow.plans.network import BUILD_ROAD_GRAPH_SQL, EDGE_GEOMETRY_SQL
from streetflow.plans.transit import ROUTE_EDGES_CTE
from streetflow.plans.vehicles import TRIP_ENDPOINTS_SQL
from streetflow.session import run_dir


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(table(spark, data_dir, name) for name in ("positions", "road_edges", "road_nodes"))


def run_origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.origin_destination_flows(*_tables(spark, data_dir))


def run_edge_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.edge_travel_times(*_tables(spark, data_dir))


def run_plan_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.plan_adherence(table(spark, data_dir, "planned_vehicles"), table(spark, data_dir, "planned_routes"),
                                table(spark, data_dir, "positions"))


def run_simulated_vs_counted_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    counted = counts_by_node(table(spark, data_dir, "count_records"), table(spark, data_dir, "count_stations"))
    return trips.simulated_vs_counted_flow(*_tables(spark, data_dir), counted)


def run_intersection_turn_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.intersection_turn_flows(*_tables(spark, data_dir))


def run_trip_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.trip_assignment(*_tables(spark, data_dir))


def run_congestion_jams(spark: SparkSession, data_dir: str) -> DataFrame:
    return jams.congestion_jams(*_tables(spark, data_dir))


def run_match_positions_to_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation's road from its place and heading; the trace's own lanes aren't read."""
    trace, edges, nodes = _tables(spark, data_dir)
    return matching.nearest_roads(trace.select("time", "id", "x", "y", "angle"), edges, nodes)


def run_traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trace joined with its roads by day, and total the stored rows."""
    path = os.path.join(run_dir(spark, "traffic_cube"), "observations")
    cube.road_observations(*_tables(spark, data_dir)).write.partitionBy("day").parquet(path)
    return cube.traffic_cube(spark.read.parquet(path))


# Expected-result SQL (DuckDB, tables as views).
ORIGIN_DESTINATION_FLOWS_SQL = f"""WITH ends AS ({TRIP_ENDPOINTS_SQL}),
times AS (SELECT id, min(time) AS first_time, max(time) - min(time) AS duration, bool_or(type = 'Bus') AS bus
          FROM positions GROUP BY id)
SELECT start_vertex_id, stop_vertex_id, CAST((first_time % 86400) // 3600 AS INTEGER) AS hour_of_day,
       count(*) AS trips, count(*) FILTER (WHERE bus) AS buses, avg(duration) AS mean_duration
FROM ends JOIN times USING (id) GROUP BY ALL
"""

PASSAGES_CTE = """best AS (
  SELECT id, time, lane FROM positions
  QUALIFY row_number() OVER (PARTITION BY id, time ORDER BY lane NULLS LAST, x, y) = 1),
on_edges AS (
  SELECT id, time, regexp_replace(lane, '_[0-9]+$', '') AS edge FROM best WHERE NOT starts_with(lane, ':')),
marked AS (
  SELECT *, CAST(edge IS DISTINCT FROM lag(edge) OVER (PARTITION BY id ORDER BY time) AS INTEGER) AS starts
  FROM on_edges),
passages AS (
  SELECT id, passage, any_value(edge) AS edge, min(time) AS first_time, max(time) - min(time) + 1 AS seconds
  FROM (SELECT *, sum(starts) OVER (PARTITION BY id ORDER BY time) AS passage FROM marked)
  GROUP BY id, passage)"""

EDGE_TRAVEL_TIMES_SQL = f"""WITH geometry AS ({EDGE_GEOMETRY_SQL}), {PASSAGES_CTE}
SELECT edge, CAST((first_time % 86400) // 3600 AS INTEGER) AS hour_of_day, count(*) AS passages,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds,
       any_value(edge_length) * count(*) / sum(seconds) AS mean_speed
FROM passages JOIN geometry ON edge_id = edge GROUP BY 1, 2
"""

PLAN_ADHERENCE_SQL = f"""WITH {ROUTE_EDGES_CTE}, {PASSAGES_CTE},
driven AS (SELECT id, list(edge ORDER BY passage) AS e FROM passages GROUP BY id),
seen AS (SELECT id, min(time) AS first_time FROM positions GROUP BY id),
plan AS (
  SELECT v.id, v.depart, r.e
  FROM (SELECT DISTINCT ON (id) id, depart, route FROM planned_vehicles) v LEFT JOIN route_edges r ON r.id = v.route)
SELECT coalesce(p.id, s.id) AS id, p.depart AS planned_depart, s.first_time, s.first_time - p.depart AS delay,
       len(p.e) AS planned_edges, CASE WHEN s.id IS NOT NULL THEN coalesce(len(d.e), 0) END AS driven_edges,
       CASE WHEN p.id IS NULL THEN 'unplanned' WHEN s.id IS NULL THEN 'missing' WHEN p.e IS NULL THEN 'no_route'
            WHEN coalesce(d.e, []::VARCHAR[]) = p.e THEN 'as_planned' ELSE 'deviated' END AS status
FROM plan p FULL JOIN seen s ON s.id = p.id LEFT JOIN driven d ON d.id = s.id
"""

SIMULATED_VS_COUNTED_FLOW_SQL = f"""WITH graph AS ({BUILD_ROAD_GRAPH_SQL}), {RATES_CTE},
counts AS (
  SELECT s.node_id, TRY_CAST(split_part(k.data_interval, '.', 1) AS INTEGER) AS hour, CAST(k.class_f2 AS BIGINT) AS cars
  FROM kept k JOIN count_stations s ON s.rc_station = k.rc_station),
passed AS (
  SELECT g.from_vertex_id AS node_id, (p.time % 86400) // 3600 AS hour,
         count(DISTINCT (p.time // 86400, p.id)) / (SELECT count(DISTINCT time // 86400) FROM positions) AS simulated
  FROM positions p JOIN graph g ON g.edge_id = regexp_replace(p.lane, '_[0-9]+$', '')
  WHERE p.type <> 'Bus' GROUP BY 1, 2),
profile AS (
  SELECT n.node_id, CAST(h.hour AS INTEGER) AS hour, c.counted, coalesce(p.simulated, 0) AS simulated
  FROM (SELECT DISTINCT node_id FROM counts) n CROSS JOIN (SELECT range AS hour FROM range(24)) h
  LEFT JOIN (SELECT node_id, hour, avg(cars) AS counted FROM counts GROUP BY 1, 2) c
    ON c.node_id = n.node_id AND c.hour = h.hour
  LEFT JOIN passed p ON p.node_id = n.node_id AND p.hour = h.hour),
shares AS (
  SELECT *, counted / nullif(sum(counted) OVER w, 0) AS counted_share,
         simulated / nullif(sum(simulated) OVER w, 0) AS simulated_share
  FROM profile WINDOW w AS (PARTITION BY node_id))
SELECT *, simulated_share - counted_share AS gap FROM shares
"""

INTERSECTION_TURN_FLOWS_SQL = f"""WITH {PASSAGES_CTE},
lines AS (
  SELECT DISTINCT e.id, e."from" AS f, e."to" AS t, b.x - a.x AS dx, b.y - a.y AS dy
  FROM road_edges e JOIN road_nodes a ON a.id = e."from" JOIN road_nodes b ON b.id = e."to"),
moves AS (
  SELECT lag(edge) OVER (PARTITION BY id ORDER BY passage) AS from_edge, edge AS to_edge,
         CAST((first_time % 86400) // 3600 AS INTEGER) AS hour_of_day FROM passages),
flows AS (
  SELECT from_edge, to_edge, hour_of_day, a.t AS node, count(*) AS movements,
         any_value(a.dx * b.dy - a.dy * b.dx) AS side, any_value(a.dx * b.dx + a.dy * b.dy) AS along
  FROM moves JOIN lines a ON a.id = from_edge JOIN lines b ON b.id = to_edge AND b.f = a.t GROUP BY ALL)
SELECT from_edge, to_edge, hour_of_day, node,
       CASE WHEN side > 0 THEN 'left' WHEN side < 0 THEN 'right' WHEN along < 0 THEN 'back' ELSE 'straight' END AS turn,
       movements, movements / sum(movements) OVER (PARTITION BY from_edge, hour_of_day) AS share
FROM flows
"""

MATCH_POSITIONS_TO_ROADS_SQL = """WITH lines AS (
  SELECT DISTINCT e.id, a.x AS ax, a.y AS ay, b.x - a.x AS dx, b.y - a.y AS dy,
         (degrees(atan2(b.x - a.x, b.y - a.y)) + 360) % 360 AS heading
  FROM road_edges e JOIN road_nodes a ON a.id = e."from" JOIN road_nodes b ON b.id = e."to"),
places AS (SELECT DISTINCT x, y, angle FROM positions),
near AS (
  SELECT p.x, p.y, p.angle, l.*, greatest(0, least(1, ((p.x - ax) * dx + (p.y - ay) * dy) / (dx * dx + dy * dy))) AS s
  FROM places p JOIN lines l ON least(abs(heading - angle), 360 - abs(heading - angle)) < 60),
best AS (
  SELECT x, y, angle, min((round(sqrt(power(x - ax - s * dx, 2) + power(y - ay - s * dy, 2)), 2), id)) AS b
  FROM near GROUP BY ALL)
SELECT p.time, p.id, p.x, p.y, p.angle, b[2] AS edge, b[1] AS distance
FROM positions p LEFT JOIN best USING (x, y, angle)
"""

TRAFFIC_CUBE_SQL = """WITH best AS (
  SELECT id, time, type, speed, regexp_replace(lane, '_[0-9]+$', '') AS edge FROM positions
  QUALIFY row_number() OVER (PARTITION BY id, time ORDER BY lane NULLS LAST, x, y, type, speed) = 1),
known AS (
  SELECT DISTINCT e.id AS edge, e.type AS road_type
  FROM road_edges e JOIN road_nodes a ON a.id = e."from" JOIN road_nodes b ON b.id = e."to"),
rows AS (
  SELECT CAST(time // 86400 AS INTEGER) AS day, CAST((time % 86400) // 3600 AS INTEGER) AS hour, road_type,
         type AS vehicle_type, id, speed
  FROM best JOIN known USING (edge))
SELECT day, hour, road_type, vehicle_type, count(DISTINCT id) AS vehicles, count(*) AS vehicle_seconds,
       avg(speed) AS mean_speed
FROM rows GROUP BY CUBE (day, hour, road_type, vehicle_type)
"""
