"""Per-vehicle windows and aggregates: step speeds, trip summaries, endpoints,
turn counts and the classifier's feature table.

All per-vehicle work shares one hash partitioning on ``id``: the trace is
shuffled once, then de-duplicated, windowed and aggregated in place.  A
vehicle's rows are bounded by its trip, so no group grows with the data set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetflow.functions.clock import hour_of, minute_of
from streetflow.functions.lanes import edge_of_lane
from streetflow.functions.sizing import broadcast_if_small, spread_by
from streetflow.operators.network import resolve_edges
from streetflow.session import work_dir

RIGHT_ANGLES = (0, 90, 180, 270)
OTHER_VERTEX = 9999


def one_row_per_second(trace: DataFrame, columns=("x", "y", "angle", "type", "speed", "pos", "slope"),
                       parts: tuple[str, ...] = ()) -> DataFrame:
    """Keep one row per (id, time): the least (lane, x, y), NULL lanes last.

    ``parts`` names columns that follow from id and time; a trace that is
    partitioned by them isn't shuffled again.
    """
    cols = [c for c in columns if c in trace.columns and c not in ("x", "y")]
    best = F.min(F.struct(F.col("lane").isNull().alias("_nolane"), "lane", "x", "y", *cols))
    return (trace.groupBy(*parts, "id", "time").agg(best.alias("_r"))
            .select(*parts, "id", "time", "_r.lane", "_r.x", "_r.y", *[f"_r.{c}" for c in cols]))


def _by_vehicle(trace: DataFrame) -> DataFrame:
    return spread_by(trace, "id")


def _step_columns(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("id").orderBy("time")
    dx = F.round(F.col("x") - F.lag("x").over(w), 6)
    dy = F.round(F.col("y") - F.lag("y").over(w), 6)
    dt = F.col("time") - F.lag("time").over(w)
    return (df.withColumns({"dx": dx, "dy": dy, "dt": dt})
            .withColumn("step_speed",
                        F.when(F.col("dt").isNull() | (F.col("dt") == 0), F.lit(0.0))
                        .otherwise(1000 * F.sqrt(F.col("dx") * F.col("dx") + F.col("dy") * F.col("dy"))
                                   / F.col("dt"))))


def step_speed(trace: DataFrame) -> DataFrame:
    """Per-observation speed from the displacement since the previous record.

    ``dx`` and ``dy`` are rounded to 6 places; speed is 1000·|d|/dt, 0 on a
    vehicle's first record.  One row per (id, time).
    """
    dedup = one_row_per_second(_by_vehicle(trace.select("id", "time", "lane", "x", "y")), ())
    return _step_columns(dedup).select("id", "time", "dx", "dy", "dt", "step_speed")


def turn_counts(trace: DataFrame, angles=RIGHT_ANGLES) -> DataFrame:
    """Heading changes per vehicle among right-angle headings only.

    Rows at other headings are removed first, then consecutive rows with
    different headings count as a turn.  Every vehicle gets a row.
    """
    dedup = one_row_per_second(_by_vehicle(trace.select("id", "time", "lane", "x", "y", "angle")),
                               ("angle",))
    return _with_turns(dedup, angles).groupBy("id").agg(
        F.sum("_turn").cast("long").alias("turnsCount"))


def _with_turns(df: DataFrame, angles=RIGHT_ANGLES) -> DataFrame:
    w = (Window.partitionBy("id").orderBy("time")
         .rowsBetween(Window.unboundedPreceding, -1))
    right = F.when(F.col("angle").isin(*angles), F.col("angle"))
    prev = F.last(right, ignorenulls=True).over(w)
    turn = F.when(right.isNotNull() & prev.isNotNull() & (right != prev), 1).otherwise(0)
    return df.withColumn("_turn", turn)


def trip_durations(trace: DataFrame) -> DataFrame:
    """First and last time and their difference per vehicle."""
    return (trace.groupBy("id")
            .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"))
            .withColumn("duration", F.col("last_time") - F.col("first_time")))


def reported_max_speed(trace: DataFrame) -> DataFrame:
    """Greatest reported speed per (id, type)."""
    return trace.groupBy("id", "type").agg(F.max("speed").alias("max_speed"))


def trip_endpoints(trace: DataFrame, edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """From-vertex of each vehicle's first edge and to-vertex of its last edge.

    The first record is the least time (ties: smaller lane), the last the
    greatest time (ties: greater lane).  Vehicles whose first or last edge is
    a junction, NULL or unknown are dropped.
    """
    ends = (trace.groupBy("id")
            .agg(F.min(F.struct("time", F.col("lane").isNull().alias("_nolane"), "lane")).alias("_f"),
                 F.max(F.struct("time", "lane")).alias("_l"))
            .select("id", edge_of_lane(F.col("_f.lane")).alias("first_edge"),
                    edge_of_lane(F.col("_l.lane")).alias("last_edge")))
    graph = broadcast_if_small(resolve_edges(edges, nodes))
    return (ends
            .join(graph.select(F.col("edge_id").alias("first_edge"),
                               F.col("from_vertex_id").alias("start_vertex_id")), "first_edge")
            .join(graph.select(F.col("edge_id").alias("last_edge"),
                               F.col("to_vertex_id").alias("stop_vertex_id")), "last_edge")
            .select("id", "first_edge", "last_edge", "start_vertex_id", "stop_vertex_id"))


def bucket_endpoints(endpoints: DataFrame, vertex_col: str, type_col: str = "type",
                     keep: str = "Bus", other: int = OTHER_VERTEX,
                     allowed: DataFrame | None = None) -> DataFrame:
    """Keep a vertex only where some ``keep`` vehicle has it, else ``other``.

    ``allowed`` may supply the vertex set (for example from training rows
    only); by default it is taken from ``endpoints`` itself.
    """
    if allowed is None:
        allowed = endpoints.filter(F.col(type_col) == keep).select(vertex_col)
    allowed = broadcast_if_small(allowed.distinct().withColumn("_keep", F.lit(True)))
    return (endpoints.join(allowed, vertex_col, "left")
            .withColumn(vertex_col, F.when(F.col("_keep"), F.col(vertex_col))
                        .otherwise(F.lit(other).cast("long")))
            .drop("_keep"))


def vehicle_features(trace: DataFrame, edges: DataFrame, nodes: DataFrame,
                     keep_type: str = "Bus") -> DataFrame:
    """One feature row per vehicle for the car-or-bus classifier.

    Speeds from one window pass, departure hour and minute, start and stop
    vertices bucketed to those used by buses, and the number of turns.  The
    trace is shuffled once by vehicle; what follows starts from a checkpoint
    with one row per vehicle.
    """
    work_dir(trace.sparkSession)
    cols = trace.select("id", "time", "lane", "x", "y", "angle", "type")
    dedup = one_row_per_second(_by_vehicle(cols), ("angle", "type"))
    steps = _with_turns(_step_columns(dedup))
    per_vehicle = steps.groupBy("id").agg(
        F.max("step_speed").alias("maxSpeed"),
        F.round(F.avg("step_speed"), 6).alias("averageSpeed"),
        F.min(F.struct("time", "lane", "type")).alias("_first"),
        F.max(F.struct("time", "lane")).alias("_last"),
        F.sum("_turn").cast("long").alias("turnsCount"))
    graph = broadcast_if_small(resolve_edges(edges, nodes))
    base = per_vehicle.select(
        "id", F.col("_first.type").alias("_raw_type"), "maxSpeed", "averageSpeed",
        hour_of(F.col("_first.time")).alias("hour"), minute_of(F.col("_first.time")).alias("minute"),
        edge_of_lane(F.col("_first.lane")).alias("_first_edge"),
        edge_of_lane(F.col("_last.lane")).alias("_last_edge"), "turnsCount").checkpoint()
    starts = base.join(graph.select(F.col("edge_id").alias("_first_edge"),
                                    F.col("from_vertex_id").alias("start_vertex_id")),
                       "_first_edge", "left")
    stops = starts.join(graph.select(F.col("edge_id").alias("_last_edge"),
                                     F.col("to_vertex_id").alias("stop_vertex_id")),
                        "_last_edge", "left")
    bus_starts = stops.filter((F.col("_raw_type") == keep_type)
                              & F.col("start_vertex_id").isNotNull()).select("start_vertex_id")
    bus_stops = stops.filter((F.col("_raw_type") == keep_type)
                             & F.col("stop_vertex_id").isNotNull()).select("stop_vertex_id")
    kept = stops.filter(F.col("start_vertex_id").isNotNull() & F.col("stop_vertex_id").isNotNull())
    kept = bucket_endpoints(kept, "start_vertex_id", "_raw_type", keep_type, allowed=bus_starts)
    kept = bucket_endpoints(kept, "stop_vertex_id", "_raw_type", keep_type, allowed=bus_stops)
    vtype = F.when(F.col("_raw_type") == keep_type, F.lit(keep_type)).otherwise(F.lit("Car"))
    return kept.select("id", vtype.alias("type"), "maxSpeed", "averageSpeed", "hour", "minute",
                       "start_vertex_id", "stop_vertex_id", "turnsCount")
