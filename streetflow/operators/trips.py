"""Whole trips and passages over road segments, and how they compare with the
plan and with roadside counts.

A passage is a vehicle's unbroken stay on one edge; rows in junctions neither
start nor end one.  All per-vehicle steps share one shuffle of the trace by id.
"""

from __future__ import annotations

import heapq
import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetflow.functions.lanes import edge_of_lane, is_junction_lane
from streetflow.functions.sizing import broadcast_if_small
from streetflow.operators.matching import edge_lines
from streetflow.operators.network import edge_geometry, resolve_edges
from streetflow.operators.routes import split_edges
from streetflow.operators.vehicles import one_row_per_second, trip_durations, trip_endpoints

DAY = 86400


def _hour_of_day(time: F.Column) -> F.Column:
    return F.floor(F.pmod(time, F.lit(DAY)) / 3600).cast("int")


def origin_destination_flows(trace: DataFrame, edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Trips, buses among them and mean duration per start and stop vertex and departure hour."""
    buses = trace.groupBy("id").agg(F.bool_or(F.col("type") == "Bus").alias("bus"))
    trips = (trip_endpoints(trace, edges, nodes).join(trip_durations(trace), "id").join(buses, "id")
             .withColumn("hour_of_day", _hour_of_day(F.col("first_time"))))
    return trips.groupBy("start_vertex_id", "stop_vertex_id", "hour_of_day").agg(
        F.count("*").alias("trips"), F.count_if("bus").alias("buses"), F.avg("duration").alias("mean_duration"))


def with_passages(trace: DataFrame) -> DataFrame:
    """One row per vehicle and second with its edge (NULL off the edges), the
    number of the passage so far, and whether a passage starts here."""
    rows = one_row_per_second(trace.select("id", "time", "lane", "x", "y").repartition("id"), ())
    edge = F.when(~is_junction_lane(F.col("lane")), edge_of_lane(F.col("lane")))
    in_time = Window.partitionBy("id").orderBy("time")
    before = F.last("edge", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.col("edge").isNotNull() & ~F.col("edge").eqNullSafe(before)
    return (rows.select("id", "time", edge.alias("edge")).withColumn("starts", starts)
            .withColumn("passage", F.sum(F.col("starts").cast("int")).over(
                in_time.rowsBetween(Window.unboundedPreceding, 0))))


def edge_travel_times(trace: DataFrame, edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Passages of each known edge by the hour of day they start in: their
    number, mean and longest time, and the mean speed in metres per second."""
    passages = (with_passages(trace).where("edge is not null").groupBy("id", "passage")
                .agg(F.first("edge").alias("edge"), F.min("time").alias("first_time"),
                     (F.max("time") - F.min("time") + 1).alias("seconds")))
    lengths = broadcast_if_small(edge_geometry(edges, nodes).select(F.col("edge_id").alias("edge"), "edge_length"))
    return (passages.groupBy("edge", _hour_of_day(F.col("first_time")).alias("hour_of_day"))
            .agg(F.count("*").alias("passages"), F.avg("seconds").alias("mean_seconds"),
                 F.max("seconds").alias("max_seconds"), F.sum("seconds").alias("total"))
            .join(lengths, "edge")
            .select("edge", "hour_of_day", "passages", "mean_seconds", "max_seconds",
                    (F.col("edge_length") * F.col("passages") / F.col("total")).alias("mean_speed")))


def plan_adherence(vehicles: DataFrame, routes: DataFrame, trace: DataFrame) -> DataFrame:
    """Each planned or traced vehicle: its delay and whether it drove its planned route.

    ``status`` is unplanned, missing (never traced), no_route (its planned route
    doesn't exist), as_planned or deviated.
    """
    planned = (vehicles.dropDuplicates(["id"]).select("id", F.col("depart").alias("planned_depart"), "route")
               .join(routes.select(F.col("id").alias("route"), split_edges(F.col("edges")).alias("planned")),
                     "route", "left")
               .select("id", "planned_depart", "planned"))
    steps = F.array_sort(F.collect_list(F.when(F.col("starts"), F.struct("time", "edge"))))
    driven = (with_passages(trace).groupBy("id")
              .agg(F.min("time").alias("first_time"), F.transform(steps, lambda s: s["edge"]).alias("driven")))
    status = (F.when(F.col("planned_depart").isNull(), "unplanned").when(F.col("first_time").isNull(), "missing")
              .when(F.col("planned").isNull(), "no_route")
              .when(F.col("planned") == F.col("driven"), "as_planned").otherwise("deviated"))
    length = lambda c: F.when(F.col(c).isNotNull(), F.size(c)).cast("int")
    return planned.join(driven, "id", "full").select(
        "id", "planned_depart", "first_time", (F.col("first_time") - F.col("planned_depart")).alias("delay"),
        length("planned").alias("planned_edges"), length("driven").alias("driven_edges"), status.alias("status"))


def simulated_vs_counted_flow(trace: DataFrame, edges: DataFrame, nodes: DataFrame, counted: DataFrame) -> DataFrame:
    """Hourly profile of the cars that leave each counted node, simulated beside counted.

    ``counted`` has (node_id, hour, cars) for each count.  Both profiles are
    also given as shares of their node's day, whose difference is ``gap``.
    """
    # Every counted node has all hours of the day: a bounded table.
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    slots = counted.select("node_id").distinct().select("node_id", hours)
    means = counted.groupBy("node_id", "hour").agg(F.avg("cars").alias("counted"))
    leaving = broadcast_if_small(resolve_edges(edges, nodes).select(
        F.col("edge_id").alias("edge"), F.col("from_vertex_id").cast("int").alias("node_id")))
    day = F.floor(F.col("time") / DAY).alias("day")
    passed = (trace.where(F.col("type") != "Bus")
              .select("id", day, _hour_of_day(F.col("time")).alias("hour"), edge_of_lane(F.col("lane")).alias("edge"))
              .join(leaving, "edge").select("node_id", "hour", "day", "id").distinct()
              .groupBy("node_id", "hour").agg(F.count("*").alias("passed")))
    days = trace.select(day).distinct().agg(F.count("*").alias("days"))
    per_node = Window.partitionBy("node_id")
    share = lambda c: F.when(F.sum(c).over(per_node) > 0, F.col(c) / F.sum(c).over(per_node))
    return (slots.join(means, ["node_id", "hour"], "left").join(passed, ["node_id", "hour"], "left")
            # One row with the number of days.
            .crossJoin(F.broadcast(days))
            .withColumn("simulated", F.when(F.col("days") > 0, F.coalesce("passed", F.lit(0)) / F.col("days"))
                        .otherwise(0.0))
            .select("node_id", "hour", "counted", "simulated", share("counted").alias("counted_share"),
                    share("simulated").alias("simulated_share"))
            .withColumn("gap", F.col("simulated_share") - F.col("counted_share")))


def intersection_turn_flows(trace: DataFrame, edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Vehicles from each approach to each exit of an intersection by the hour of day they reach the exit.

    ``turn`` is the driver's: straight, left, right or back.  ``share`` is the
    part of the approach's vehicles in that hour.
    """
    in_time = Window.partitionBy("id").orderBy("time")
    moves = (with_passages(trace).where("starts").withColumn("from_edge", F.lag("edge").over(in_time))
             .where("from_edge is not null")
             .groupBy("from_edge", F.col("edge").alias("to_edge"), _hour_of_day(F.col("time")).alias("hour_of_day"))
             .agg(F.count("*").alias("movements")))
    ends = resolve_edges(edges, nodes).select(F.col("edge_id").alias("edge"), "from", "to")
    lines = edge_lines(edges, nodes).select("edge", (F.col("bx") - F.col("ax")).alias("dx"),
                                            (F.col("by") - F.col("ay")).alias("dy")).join(ends, "edge")
    side = lambda name: broadcast_if_small(lines.select(*[F.col(c).alias(f"{name}_{c}") for c in lines.columns]))
    cross = F.col("from_dx") * F.col("to_dy") - F.col("from_dy") * F.col("to_dx")
    along = F.col("from_dx") * F.col("to_dx") + F.col("from_dy") * F.col("to_dy")
    turn = (F.when(F.abs(cross) > 1e-9 * F.abs(along), F.when(cross > 0, "left").otherwise("right"))
            .when(along < 0, "back").otherwise("straight"))
    approach = Window.partitionBy("from_edge", "hour_of_day")
    return (moves.join(side("from"), "from_edge").join(side("to"), "to_edge").where("from_to = to_from")
            .select("from_edge", "to_edge", "hour_of_day", F.col("from_to").alias("node"), turn.alias("turn"), "movements",
                    (F.col("movements") / F.sum("movements").over(approach)).alias("share")))


def _load_edges(source: int, trips: dict[int, int], ways: dict[int, list[tuple]]) -> dict[str, float]:
    """Load of each edge if the trips from ``source`` to each vertex split evenly over their shortest routes."""
    least, routes, into, order = {source: 0}, {source: 1}, {}, []
    heap, left = [(0, source)], set(trips)
    while heap and left:
        length, vertex = heapq.heappop(heap)
        if length > least[vertex]:
            continue
        order.append(vertex)
        left.discard(vertex)
        for edge, end, more in ways.get(vertex, ()):
            known = least.get(end, math.inf)
            if length + more < known:
                least[end], routes[end], into[end] = length + more, 0, []
                heapq.heappush(heap, (length + more, end))
            if length + more <= known:
                routes[end] += routes[vertex]
                into[end].append((edge, vertex))
    load, waiting = {}, {v: float(n) for v, n in trips.items() if v in least and v != source}
    for vertex in reversed(order):
        for edge, before in into.get(vertex, ()) if vertex in waiting else ():
            part = waiting[vertex] * routes[before] / routes[vertex]
            load[edge] = part
            waiting[before] = waiting.get(before, 0.0) + part
    return load


def trip_assignment(trace: DataFrame, edges: DataFrame, nodes: DataFrame, parts: int = 64) -> DataFrame:
    """Load of every known edge if all trips took shortest routes, beside the trips that drove on it.

    A trip with several shortest routes is split evenly over them.  The trips
    are counted by their ends first and dealt by start to ``parts`` groups; each
    group gets a copy of the road network.
    """
    trips = trip_endpoints(trace, edges, nodes).select("id", "start_vertex_id", "stop_vertex_id")
    ends = (trips.where("start_vertex_id != stop_vertex_id").groupBy("start_vertex_id", "stop_vertex_id")
            .agg(F.count("*").alias("trips")).withColumn("part", F.pmod("start_vertex_id", F.lit(parts)).cast("int")))
    # Whole micrometres, at least one: sums of lengths are then exact, whatever their order.
    length = F.greatest(F.round(F.col("edge_length") * 1e6).cast("long"), F.lit(1))
    lengths = edge_geometry(edges, nodes).select("edge_id", length.alias("length"))
    roads = (resolve_edges(edges, nodes).join(lengths, "edge_id")
             .select("edge_id", "from_vertex_id", "to_vertex_id", "length",
                     F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("road_part")))

    def assign(asked: pd.DataFrame, network: pd.DataFrame) -> pd.DataFrame:
        ways: dict[int, list[tuple]] = {}
        if len(asked):
            for edge, start, end, length in zip(network["edge_id"], network["from_vertex_id"], network["to_vertex_id"],
                                                network["length"]):
                ways.setdefault(start, []).append((edge, end, length))
        total: dict[str, float] = {}
        for source, of in asked.groupby("start_vertex_id"):
            for edge, load in _load_edges(source, dict(zip(of["stop_vertex_id"], of["trips"])), ways).items():
                total[edge] = total.get(edge, 0.0) + load
        return pd.DataFrame({"edge": pd.Series(list(total), dtype=object), "load": pd.Series(list(total.values()), dtype=float)})

    assigned = (ends.groupBy("part").cogroup(roads.groupBy("road_part")).applyInPandas(assign, "edge string, load double")
                .groupBy("edge").agg(F.sum("load").alias("assigned")))
    driven = (trace.select("id", edge_of_lane(F.col("lane")).alias("edge")).distinct().join(trips.select("id"), "id", "left_semi")
              .groupBy("edge").agg(F.count("*").alias("driven")))
    return (resolve_edges(edges, nodes).select(F.col("edge_id").alias("edge")).join(assigned, "edge", "left")
            .join(driven, "edge", "left")
            .select("edge", F.coalesce("assigned", F.lit(0.0)).alias("assigned"),
                    F.coalesce("driven", F.lit(0).cast("long")).alias("driven")))
