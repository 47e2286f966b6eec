"""Route and timetable jobs: planned trips, route measures, the route
catalogue, route enumeration and the bus timetable."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from streetflow.operators import routes as rt
from streetflow.plans.common import table
from streetflow.session import run_dir, work_dir
from streetflow.sources.files import write_route_json

# Longest route (in nodes) the registered enumeration explores.
ENUMERATION_MAX_NODES = 8


def run_planned_trip_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.planned_trip_routes(table(spark, data_dir, "planned_vehicles"),
                                  table(spark, data_dir, "planned_routes"))


def run_route_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.route_metrics(table(spark, data_dir, "planned_routes"))


def run_route_catalogue_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the origin-destination route catalogue as JSON and read it back."""
    catalogue = rt.route_catalogue(table(spark, data_dir, "planned_routes"),
                                   table(spark, data_dir, "road_nodes"))
    path = os.path.join(run_dir(spark, "route_catalogue"), "json")
    write_route_json(catalogue, path)
    return spark.read.schema(catalogue.schema).json(path)


def run_bus_route_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.bus_route_endpoints(table(spark, data_dir, "planned_vehicles"),
                                  table(spark, data_dir, "planned_routes"))


def run_enumerate_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    work_dir(spark)
    return rt.enumerate_routes(table(spark, data_dir, "road_edges"), table(spark, data_dir, "road_nodes"),
                               max_nodes=ENUMERATION_MAX_NODES, min_nodes=5)


def run_bus_timetable_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.bus_timetable_pairs(table(spark, data_dir, "bus_lines"))


def run_expand_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.expand_timetable(table(spark, data_dir, "bus_lines"))


def run_index_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return rt.index_stops(table(spark, data_dir, "bus_lines"), table(spark, data_dir, "bus_stops"))


# Expected-result SQL (DuckDB, tables as views).
ROUTE_EDGES_CTE = """route_edges AS (
  SELECT id, CASE WHEN trim(edges) = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(trim(edges), ' +') END AS e
  FROM planned_routes)"""

PLANNED_TRIP_ROUTES_SQL = "WITH " + ROUTE_EDGES_CTE + """
SELECT v.id, v.depart, v.type, v.route, r.e AS edges, CAST(len(r.e) AS INTEGER) AS n_edges
FROM (SELECT DISTINCT ON (id) id, depart, type, route FROM planned_vehicles) v
JOIN route_edges r ON r.id = v.route
"""

ROUTE_METRICS_CTE = ROUTE_EDGES_CTE + """,
steps AS (
  SELECT r.id, s.pos, s.edge,
         regexp_extract(s.edge, '^([^_:]+_[0-9]+)to([^_:]+_[0-9]+)$', 1) AS f,
         regexp_extract(s.edge, '^([^_:]+_[0-9]+)to([^_:]+_[0-9]+)$', 2) AS t
  FROM route_edges r, LATERAL (SELECT unnest(r.e) AS edge, generate_subscripts(r.e, 1) AS pos) s),
dirs AS (
  SELECT id, pos, f, t,
         CASE WHEN fa = ta AND ts > fs THEN 'N' WHEN fa = ta AND ts < fs THEN 'S'
              WHEN fs = ts AND ta > fa THEN 'E' WHEN fs = ts AND ta < fa THEN 'W' END AS dir
  FROM (SELECT *, list_position(['12', '11', '10', 'Elm', 'Stonebridge', 'Orchard', 'Beacon', 'Ashton'],
                                split_part(f, '_', 1)) AS fa,
               list_position(['12', '11', '10', 'Elm', 'Stonebridge', 'Orchard', 'Beacon', 'Ashton'],
                             split_part(t, '_', 1)) AS ta,
               TRY_CAST(split_part(f, '_', 2) AS INTEGER) AS fs, TRY_CAST(split_part(t, '_', 2) AS INTEGER) AS ts
        FROM steps)),
metrics AS (
  SELECT id, CAST(count(*) AS INTEGER) AS length,
         CAST(sum(CASE WHEN prev IS NOT NULL AND dir IS NOT NULL AND dir <> prev THEN 1 ELSE 0 END) AS INTEGER)
           AS turns,
         nullif(arg_min(f, pos), '') AS first_node, nullif(arg_max(t, pos), '') AS last_node
  FROM (SELECT *, lag(dir) OVER (PARTITION BY id ORDER BY pos) AS prev FROM dirs) GROUP BY id)"""

ROUTE_METRICS_SQL = "WITH " + ROUTE_METRICS_CTE + " SELECT * FROM metrics"

BUS_ROUTE_ENDPOINTS_SQL = "WITH " + ROUTE_METRICS_CTE + """
SELECT m.id AS route, m.first_node, m.last_node, b.buses
FROM metrics m JOIN (SELECT route, count(DISTINCT id) AS buses FROM planned_vehicles
                     WHERE type = 'Bus' GROUP BY route) b ON b.route = m.id
"""

BUS_TIMETABLE_PAIRS_SQL = """
SELECT busroute, TRY_CAST(split_part(busroute, '|', 1) AS INTEGER) AS source_vertex,
       TRY_CAST(split_part(busroute, '|', 2) AS INTEGER) AS sink_vertex, active_hrs, start_min, stops
FROM bus_lines
"""

EXPAND_TIMETABLE_SQL = """
WITH hours AS (SELECT DISTINCT busroute, start_min, stops, unnest(active_hrs) AS hour FROM bus_lines)
SELECT h.busroute, CAST(d.day AS INTEGER) AS day, h.hour,
       CAST(d.day * 86400 + h.hour * 3600 + h.start_min * 60 AS BIGINT) AS depart,
       list_transform(h.stops, lambda s: {'stop': s, 'duration': 420}) AS stops
FROM hours h CROSS JOIN (SELECT range AS day FROM range(14)) d
"""

INDEX_STOPS_SQL = """
WITH positioned AS (
  SELECT busroute, CAST(generate_subscripts(stops, 1) - 1 AS INTEGER) AS position, unnest(stops) AS stop
  FROM bus_lines),
names AS (
  SELECT stop, CAST(dense_rank() OVER (ORDER BY stop) - 1 AS INTEGER) AS station_index
  FROM (SELECT DISTINCT stop FROM positioned))
SELECT p.busroute, p.position, p.stop, n.station_index, regexp_replace(s.lane, '_[0-9]+$', '') AS edge
FROM positioned p JOIN names n USING (stop) LEFT JOIN bus_stops s ON s.id = p.stop
"""
