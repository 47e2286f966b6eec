"""Edge congestion panel jobs: the full panel and its daily incremental form."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streetflow.functions.clock import INTERVAL_SECONDS, SECONDS_PER_DAY
from streetflow.functions.sizing import broadcast_if_small
from streetflow.operators import edges as ed
from streetflow.operators import summaries
from streetflow.operators.vehicles import trip_durations
from streetflow.sources.files import write_csv
from streetflow.operators.network import edge_geometry
from streetflow.plans.common import stored
from streetflow.session import run_dir
from streetflow.sources.snapshots import read_snapshot, replace_partitions
from streetflow.sources.tables import load_table


def inputs(spark: SparkSession, data_dir: str):
    """The trace and the network of a data folder."""
    return (load_table(spark, data_dir, "positions"),
            load_table(spark, data_dir, "road_edges"),
            load_table(spark, data_dir, "road_nodes"))


def write_panel(panel: DataFrame, path: str, delta: int = INTERVAL_SECONDS) -> None:
    """Store the panel as Parquet partitioned by day (dynamic overwrite).

    Rows are first clustered by day so each day is written by one task as one
    file, however many edge partitions produced it.
    """
    day = F.floor(F.col("interval_id") * delta / SECONDS_PER_DAY).cast("int")
    (panel.withColumn("day", day).hint("rebalance", F.col("day"))
     .write.mode("overwrite").partitionBy("day").parquet(path))


def build_panel(spark: SparkSession, data_dir: str, delta: int = INTERVAL_SECONDS) -> DataFrame:
    """The edge panel of a data folder, computed but not stored."""
    trace, edges, nodes = inputs(spark, data_dir)
    return ed.edge_features(trace, edges, nodes, delta)


def run_edge_features(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      delta: int = INTERVAL_SECONDS) -> DataFrame:
    """Compute the congestion panel, store it by day and return the stored rows."""
    path = out_dir or os.path.join(run_dir(spark, "edge_features"), "panel")
    write_panel(build_panel(spark, data_dir, delta), path, delta)
    return spark.read.parquet(path).select(*ed.PANEL_COLUMNS)


def run_edge_features_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The congestion panel at one-hour intervals, stored by day."""
    return run_edge_features(spark, data_dir, delta=3600)


def stored_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel of a data folder, stored once per session and reused by the
    jobs that start from it."""
    return stored(spark, "edge_panel", data_dir, lambda: build_panel(spark, data_dir))


def run_edge_second_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles of each type on each known edge at each second."""
    trace, edges, nodes = inputs(spark, data_dir)
    return ed.edge_occupancy(trace, edges, nodes).select(
        "edge", "time", "car1", "car2", "car3", "bus", "num_vehicles")


def run_edge_occupancy_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known edge over the trace's whole span, as spans of unchanged occupancy: the gap-free
    panel by the second without a row for each second."""
    trace, edges, nodes = inputs(spark, data_dir)
    span = trace.agg(F.min("time").alias("lo"), F.max("time").alias("hi")).first()
    if span["lo"] is None:
        return ed.occupancy_spans(ed.edge_occupancy(trace, edges, nodes), edge_geometry(edges, nodes).limit(0), 0, 0)
    return ed.occupancy_spans(ed.edge_occupancy(trace, edges, nodes), edge_geometry(edges, nodes), span["lo"], span["hi"])


def edge_seconds(spark: SparkSession, data_dir: str, first: int, last: int) -> DataFrame:
    """Every known edge at every second of a time window, zero-filled, with density."""
    trace, edges, nodes = inputs(spark, data_dir)
    inside = trace.filter(F.col("time").between(first, last))
    return ed.fill_edge_gaps(ed.edge_occupancy(inside, edges, nodes), edge_geometry(edges, nodes), first, last)


# The second day's quarter hour from 08:00.
DEFAULT_WINDOW = (115_200, 116_099)


def run_edge_seconds_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel by the second of one quarter hour in the morning peak."""
    return edge_seconds(spark, data_dir, *DEFAULT_WINDOW)


def slice_time(panel: DataFrame, hours=(7, 9), max_interval: int | None = None,
               slot: tuple | None = None) -> DataFrame:
    """Keep an inclusive hour band, a leading period and/or one calendar slot."""
    out = panel
    if hours is not None:
        out = out.filter(F.col("hour_of_day").between(hours[0], hours[1]))
    if max_interval is not None:
        out = out.filter(F.col("interval_id") <= max_interval)
    if slot is not None:
        day, hour, minute = slot
        out = out.filter((F.col("day_of_week") == day) & (F.col("hour_of_day") == hour)
                         & (F.col("minute_of_hour") == minute))
    return out


def run_slice_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The morning band (07:00-09:59) of the panel."""
    return slice_time(stored_panel(spark, data_dir)).select(
        "edge", "interval_id", "day_of_week", "hour_of_day", "minute_of_hour", "t_0_density")


def run_interval_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.interval_averages(stored_panel(spark, data_dir))


def run_avenue_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.avenue_series(stored_panel(spark, data_dir))


def run_street_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.street_series(stored_panel(spark, data_dir))


def run_summary_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary job: per-edge, per-interval, per-avenue and per-street
    averages and trip durations, each written as header CSV."""
    panel = stored_panel(spark, data_dir)
    base = run_dir(spark, "summary_statistics")
    edge_avg = summaries.edge_averages(panel)
    write_csv(edge_avg, os.path.join(base, "edge_averages"))
    write_csv(summaries.interval_averages(panel), os.path.join(base, "interval_averages"))
    write_csv(summaries.avenue_series(panel), os.path.join(base, "avenue_series"))
    write_csv(summaries.street_series(panel), os.path.join(base, "street_series"))
    trace = load_table(spark, data_dir, "positions")
    write_csv(trip_durations(trace), os.path.join(base, "trip_durations"))
    return (spark.read.option("header", "true").schema(edge_avg.schema)
            .csv(os.path.join(base, "edge_averages")))


def run_measure_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.histogram(stored_panel(spark, data_dir), summaries.MEASURES, bins=50)


def run_log_density_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.log_histogram(stored_panel(spark, data_dir), "t_0_density")


def _known_edge_ids(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    return edge_geometry(edges, nodes).select(F.col("edge_id").alias("edge"))


def run_approx_vehicles_per_edge_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    trace, edges, nodes = inputs(spark, data_dir)
    known = broadcast_if_small(_known_edge_ids(edges, nodes))
    return summaries.approx_vehicles_per_edge_hour(trace, known)


def run_approx_edge_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    trace, edges, nodes = inputs(spark, data_dir)
    known = broadcast_if_small(_known_edge_ids(edges, nodes))
    return summaries.approx_speed_quantiles(trace, known)


DAILY_COLUMNS = ["edge", "interval_id", "day", "tot_vehicle_count", "t_0_density",
                 "delta_1", "delta_2", "delta_3"]


def upsert_edge_day(spark: SparkSession, trace: DataFrame, geometry: DataFrame,
                    day: int, table_path: str, delta: int = INTERVAL_SECONDS) -> None:
    """Rewrite partition ``day`` of the stored daily panel.

    The day's 96 intervals are computed for every known edge; the three
    intervals before the day are read from the stored table, so deltas run on
    across days.  Only that partition is
    replaced, in one step at the end, so a rerun or a restart after a failure
    neither repeats nor loses rows.
    """
    per_day = SECONDS_PER_DAY // delta
    first, last = day * per_day, day * per_day + per_day - 1
    lo, hi = day * SECONDS_PER_DAY, (day + 1) * SECONDS_PER_DAY
    day_trace = trace.filter((F.col("time") >= lo) & (F.col("time") < hi))
    counts = ed.interval_counts(day_trace, geometry, delta)
    today = (ed.assemble_panel(counts, ed.interval_spine(geometry, first, last))
             .select("edge", "interval_id", "tot_vehicle_count", "t_0_density")
             .withColumn("_today", F.lit(True)))
    history = _previous_intervals(spark, table_path, day, first)
    if history is not None:
        today = today.unionByName(history)
    w = Window.partitionBy("edge").orderBy("interval_id")
    deltas = {f"delta_{k}": F.when(F.lag("interval_id", k).over(w) == F.col("interval_id") - k,
                                   F.col("t_0_density") - F.lag("t_0_density", k).over(w))
              for k in (1, 2, 3)}
    result = (today.withColumns(deltas).filter("_today")
              .withColumn("day", F.lit(int(day))).select(*DAILY_COLUMNS))
    replace_partitions(result, table_path, "day")


def _previous_intervals(spark: SparkSession, table_path: str, day: int, first: int):
    stored_rows = read_snapshot(spark, table_path)
    if stored_rows is None:
        return None
    prev = (stored_rows.filter((F.col("day") == day - 1) & (F.col("interval_id") >= first - 3))
            .select("edge", "interval_id", "tot_vehicle_count", "t_0_density")
            .withColumn("_today", F.lit(False)))
    return prev


def trace_days(trace: DataFrame) -> list[int]:
    """The days present in a trace, in increasing order (one small aggregate)."""
    day = F.col("day") if "day" in trace.columns else F.floor(F.col("time") / SECONDS_PER_DAY).cast("int")
    rows = trace.select(day.alias("d")).distinct()
    return sorted(r["d"] for r in rows.collect())


def run_edge_features_daily_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every day of the trace in order into the stored daily panel.

    The trace is first laid out by day, as the ingest job stores it, so each
    daily run reads only its own day's partition.
    """
    trace, edges, nodes = inputs(spark, data_dir)
    base = run_dir(spark, "edge_features_daily")
    table_path, staged_path = os.path.join(base, "panel"), os.path.join(base, "trace_by_day")
    day = F.floor(F.col("time") / SECONDS_PER_DAY).cast("int")
    (trace.select("time", "id", "type", "lane").withColumn("day", day).hint("rebalance", F.col("day"))
     .write.mode("overwrite").partitionBy("day").parquet(staged_path))
    staged = spark.read.parquet(staged_path)
    geometry = broadcast_if_small(edge_geometry(edges, nodes).cache())
    for d in trace_days(staged):
        upsert_edge_day(spark, staged.filter(F.col("day") == d), geometry, d, table_path)
    geometry.unpersist()
    return read_snapshot(spark, table_path).select(*DAILY_COLUMNS)


# Expected-result SQL (DuckDB, tables as views) for the panel and its summaries.
KNOWN_EDGE_GEOMETRY_SQL = """
known_geometry AS (
  SELECT e.id AS edge, e."from" AS "from", e."to" AS "to",
         CAST(substr(e.type, 1, 1) AS INTEGER) AS numLanes,
         sqrt(power(a.x - b.x, 2) + power(a.y - b.y, 2)) AS edge_length,
         sqrt(power(a.x - b.x, 2) + power(a.y - b.y, 2)) * CAST(substr(e.type, 1, 1) AS INTEGER) AS edge_area
  FROM (SELECT DISTINCT * FROM road_edges) e
  JOIN road_nodes a ON a.id = e."from" JOIN road_nodes b ON b.id = e."to")"""

def edge_panel_cte(delta: int) -> str:
    """The panel as a DuckDB CTE named ``panel`` for intervals of ``delta`` seconds."""
    return "WITH" + KNOWN_EDGE_GEOMETRY_SQL + f""",
observed AS (
  SELECT DISTINCT regexp_replace(lane, '_[0-9]+$', '') AS edge, time // {delta} AS interval_id, type, id, time
  FROM positions WHERE lane IS NOT NULL),
type_counts AS (
  SELECT o.edge, o.interval_id,
         count(*) FILTER (WHERE o.type = 'Car1') AS c1, count(*) FILTER (WHERE o.type = 'Car2') AS c2,
         count(*) FILTER (WHERE o.type = 'Car3') AS c3, count(*) FILTER (WHERE o.type = 'Bus') AS cb
  FROM observed o JOIN known_geometry g ON g.edge = o.edge GROUP BY o.edge, o.interval_id),
span AS (SELECT unnest(range(min(time) // {delta}, max(time) // {delta} + 1)) AS interval_id FROM positions),
filled AS (
  SELECT g.edge, g."from", g."to", g.numLanes, g.edge_length, g.edge_area, s.interval_id,
         coalesce(c.c1, 0) AS tot_car1_count, coalesce(c.c2, 0) AS tot_car2_count,
         coalesce(c.c3, 0) AS tot_car3_count, coalesce(c.cb, 0) AS tot_bus_count
  FROM known_geometry g CROSS JOIN span s
  LEFT JOIN type_counts c ON c.edge = g.edge AND c.interval_id = s.interval_id),
weighted AS (
  SELECT *, 4 * tot_car1_count + 5 * tot_car2_count + 7 * tot_car3_count + 15 * tot_bus_count
            AS tot_vehicle_count FROM filled),
panel AS (
  SELECT edge, "from", "to", numLanes, edge_length, edge_area, interval_id, tot_car1_count,
         tot_car2_count, tot_car3_count, tot_bus_count, tot_vehicle_count,
         tot_vehicle_count / edge_area AS t_0_density,
         CAST((interval_id * {delta} + {delta - 1}) // 604800 AS INTEGER) AS week,
         CAST(((interval_id * {delta} + {delta - 1}) % 604800) // 86400 AS INTEGER) AS day_of_week,
         CAST(((interval_id * {delta} + {delta - 1}) % 86400) // 3600 AS INTEGER) AS hour_of_day,
         CAST(((interval_id * {delta} + {delta - 1}) % 3600) // 60 AS INTEGER) AS minute_of_hour,
         tot_vehicle_count / edge_area - lag(tot_vehicle_count / edge_area, 1) OVER w AS delta_1,
         tot_vehicle_count / edge_area - lag(tot_vehicle_count / edge_area, 2) OVER w AS delta_2,
         tot_vehicle_count / edge_area - lag(tot_vehicle_count / edge_area, 3) OVER w AS delta_3
  FROM weighted WINDOW w AS (PARTITION BY edge ORDER BY interval_id))
"""


EDGE_PANEL_CTE = edge_panel_cte(INTERVAL_SECONDS)

EDGE_FEATURES_SQL = EDGE_PANEL_CTE + "SELECT * FROM panel"

HOURLY_SECONDS = 3600
EDGE_FEATURES_HOURLY_SQL = edge_panel_cte(HOURLY_SECONDS) + "SELECT * FROM panel"

EDGE_SECOND_OCCUPANCY_SQL = "WITH" + KNOWN_EDGE_GEOMETRY_SQL + """,
observed AS (
  SELECT DISTINCT regexp_replace(lane, '_[0-9]+$', '') AS edge, time, type, id
  FROM positions WHERE lane IS NOT NULL)
SELECT o.edge, o.time,
       count(*) FILTER (WHERE o.type = 'Car1') AS car1, count(*) FILTER (WHERE o.type = 'Car2') AS car2,
       count(*) FILTER (WHERE o.type = 'Car3') AS car3, count(*) FILTER (WHERE o.type = 'Bus') AS bus,
       4 * count(*) FILTER (WHERE o.type = 'Car1') + 5 * count(*) FILTER (WHERE o.type = 'Car2')
       + 7 * count(*) FILTER (WHERE o.type = 'Car3') + 15 * count(*) FILTER (WHERE o.type = 'Bus')
       AS num_vehicles
FROM observed o JOIN known_geometry g ON g.edge = o.edge GROUP BY o.edge, o.time
"""

_SECONDS_SQL = "WITH" + KNOWN_EDGE_GEOMETRY_SQL + """,
occupied AS (
  SELECT edge, time, time // 86400 AS day, sum(CASE type WHEN 'Car1' THEN 4 WHEN 'Car2' THEN 5 WHEN 'Car3' THEN 7 WHEN 'Bus' THEN 15 END) AS n
  FROM (SELECT DISTINCT regexp_replace(lane, '_[0-9]+$', '') AS edge, time, type, id FROM positions WHERE lane IS NOT NULL)
  WHERE edge IN (SELECT edge FROM known_geometry) AND type IN ('Car1', 'Car2', 'Car3', 'Bus') GROUP BY ALL)"""

EDGE_OCCUPANCY_SPANS_SQL = _SECONDS_SQL + """,
runs AS (SELECT *, time - row_number() OVER (PARTITION BY edge, day, n ORDER BY time) AS run FROM occupied),
busy AS (SELECT edge, day, n, min(time) AS first_second, max(time) AS last_second FROM runs GROUP BY edge, day, n, run),
bounds AS (SELECT min(time) AS lo, max(time) AS hi FROM positions),
days AS (SELECT day, greatest(day * 86400, lo) AS first_second, least(day * 86400 + 86399, hi) AS last_second
         FROM bounds, LATERAL (SELECT unnest(range(lo // 86400, hi // 86400 + 1)) AS day)),
marks AS (
  SELECT edge, day, n, first_second, last_second FROM busy
  UNION ALL SELECT edge, day, NULL, first_second - 1, first_second - 1 FROM known_geometry, days
  UNION ALL SELECT edge, day, NULL, last_second + 1, last_second + 1 FROM known_geometry, days),
free AS (
  SELECT edge, 0 AS n, last_second + 1 AS first_second,
         lead(first_second) OVER (PARTITION BY edge, day ORDER BY first_second) - 1 AS last_second FROM marks),
spans AS (SELECT edge, n, first_second, last_second FROM busy UNION ALL SELECT * FROM free WHERE first_second <= last_second)
SELECT edge, first_second, last_second, CAST(n AS BIGINT) AS num_vehicles, n / edge_area AS density
FROM spans JOIN known_geometry USING (edge)
"""

EDGE_SECONDS_WINDOW_SQL = _SECONDS_SQL + f"""
SELECT g.edge, s.time, CAST(coalesce(o.n, 0) AS BIGINT) AS num_vehicles, coalesce(o.n, 0) / g.edge_area AS density
FROM known_geometry g CROSS JOIN (SELECT unnest(range({DEFAULT_WINDOW[0]}, {DEFAULT_WINDOW[1] + 1})) AS time) s
LEFT JOIN occupied o ON o.edge = g.edge AND o.time = s.time
"""

SLICE_TIME_SQL = EDGE_PANEL_CTE + """
SELECT edge, interval_id, day_of_week, hour_of_day, minute_of_hour, t_0_density
FROM panel WHERE hour_of_day BETWEEN 7 AND 9
"""

_AVERAGES = """avg(t_0_density) AS avg_density, avg(delta_1) AS avg_delta_1, avg(delta_2) AS avg_delta_2,
       avg(delta_3) AS avg_delta_3, avg(tot_vehicle_count) AS avg_tot_vehicle_count"""

INTERVAL_AVERAGES_SQL = EDGE_PANEL_CTE + f"SELECT interval_id, {_AVERAGES} FROM panel GROUP BY interval_id"

EDGE_AVERAGES_SQL = EDGE_PANEL_CTE + f"SELECT edge, {_AVERAGES} FROM panel GROUP BY edge"

AVENUE_SERIES_SQL = EDGE_PANEL_CTE + """
SELECT split_part("from", '_', 1) AS avenue, interval_id, CAST(sum(tot_vehicle_count) AS BIGINT) AS vehicles,
       sum(tot_vehicle_count) / sum(edge_area) AS density
FROM panel WHERE split_part("from", '_', 1) = split_part("to", '_', 1) GROUP BY ALL
"""

STREET_SERIES_SQL = EDGE_PANEL_CTE + """
SELECT split_part("from", '_', 2) AS street, interval_id, CAST(sum(tot_vehicle_count) AS BIGINT) AS vehicles,
       sum(tot_vehicle_count) / sum(edge_area) AS density
FROM panel WHERE split_part("from", '_', 2) = split_part("to", '_', 2) GROUP BY ALL
"""

MEASURE_HISTOGRAM_SQL = EDGE_PANEL_CTE + """,
complete AS (SELECT * FROM panel WHERE delta_1 IS NOT NULL AND delta_2 IS NOT NULL AND delta_3 IS NOT NULL),
long AS (
  UNPIVOT (SELECT t_0_density, delta_1, delta_2, delta_3, CAST(tot_vehicle_count AS DOUBLE) AS tot_vehicle_count
           FROM complete)
  ON t_0_density, delta_1, delta_2, delta_3, tot_vehicle_count INTO NAME measure VALUE value),
ranges AS (SELECT measure, min(value) AS lo, max(value) AS hi FROM long GROUP BY measure),
binned AS (
  SELECT l.measure, CASE WHEN r.hi = r.lo THEN 0
         ELSE least(CAST(floor((l.value - r.lo) / ((r.hi - r.lo) / 50)) AS INTEGER), 49) END AS bin
  FROM long l JOIN ranges r USING (measure)),
counts AS (SELECT measure, bin, count(*) AS n FROM binned GROUP BY ALL)
SELECT r.measure, b.bin, r.lo + b.bin * (r.hi - r.lo) / 50 AS bin_lo,
       r.lo + (b.bin + 1) * (r.hi - r.lo) / 50 AS bin_hi, coalesce(c.n, 0) AS count
FROM ranges r CROSS JOIN (SELECT CAST(range AS INTEGER) AS bin FROM range(50)) b
LEFT JOIN counts c ON c.measure = r.measure AND c.bin = b.bin
"""

LOG_DENSITY_HISTOGRAM_SQL = EDGE_PANEL_CTE + """,
kept AS (SELECT t_0_density AS v FROM panel WHERE t_0_density BETWEEN 0.001 AND 1),
binned AS (SELECT least(CAST(floor((log10(v) + 3) / 3 * 49) AS INTEGER), 48) AS bin FROM kept),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT b.bin, pow(10, -3 + 3 * b.bin / 49) AS bin_lo, pow(10, -3 + 3 * (b.bin + 1) / 49) AS bin_hi,
       coalesce(c.n, 0) AS count
FROM (SELECT CAST(range AS INTEGER) AS bin FROM range(49)) b LEFT JOIN counts c USING (bin)
"""
