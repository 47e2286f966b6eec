"""Planned routes, the route catalogue, route enumeration and the bus
timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetflow.functions.grid import (AVENUES_WEST_TO_EAST, edge_from, edge_to,
                                       grid_distance, travel_direction)
from streetflow.functions.lanes import edge_of_lane
from streetflow.functions.sizing import broadcast_if_small
from streetflow.operators.network import index_nodes, known_edges, node_roles

STOP_SECONDS = 420


def split_edges(edges: F.Column) -> F.Column:
    """Space-separated edge ids as an ordered array; runs of spaces and
    leading or trailing spaces are ignored, an empty list gives []."""
    trimmed = F.trim(edges)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " +"))


def planned_trip_routes(vehicles: DataFrame, routes: DataFrame) -> DataFrame:
    """Planned vehicles with their route's edges as an ordered list."""
    r = routes.select(F.col("id").alias("route"), split_edges(F.col("edges")).alias("edges"))
    return (vehicles.dropDuplicates(["id"]).select("id", "depart", "type", "route")
            .join(r, "route")
            .select("id", "depart", "type", "route", "edges",
                    F.size("edges").cast("int").alias("n_edges")))


def _turns(edges: F.Column, avenues=AVENUES_WEST_TO_EAST) -> F.Column:
    dirs = F.transform(edges, lambda e: travel_direction(edge_from(e), edge_to(e), avenues))
    n = F.size(dirs)
    changes = F.aggregate(
        F.sequence(F.lit(2), F.greatest(n, F.lit(2))), F.lit(0),
        lambda acc, i: acc + F.when(
            (i <= n) & (F.element_at(dirs, i) != F.element_at(dirs, i - 1)), 1).otherwise(0))
    return F.when(n < 2, F.lit(0)).otherwise(changes).cast("int")


def route_metrics(routes: DataFrame, avenues=AVENUES_WEST_TO_EAST) -> DataFrame:
    """Per planned route: edge count, direction changes and end nodes."""
    r = routes.select("id", split_edges(F.col("edges")).alias("_e")).filter(F.size("_e") > 0)
    return r.select("id", F.size("_e").cast("int").alias("length"),
                    _turns(F.col("_e"), avenues).alias("turns"),
                    edge_from(F.element_at("_e", 1)).alias("first_node"),
                    edge_to(F.element_at("_e", -1)).alias("last_node"))


def bus_route_endpoints(vehicles: DataFrame, routes: DataFrame, vehicle_type: str = "Bus") -> DataFrame:
    """Distinct routes driven by planned vehicles of a type, with end nodes."""
    users = (vehicles.filter(F.col("type") == vehicle_type)
             .groupBy(F.col("route")).agg(F.count_distinct("id").alias("buses")))
    return (route_metrics(routes).withColumnRenamed("id", "route")
            .join(users, "route")
            .select("route", "first_node", "last_node", "buses"))


def _node_map(nodes: DataFrame) -> DataFrame:
    """One row holding a map from node id to vertex id (a bounded dimension)."""
    idx = index_nodes(nodes)
    return idx.agg(F.map_from_entries(F.collect_list(F.struct("id", "vertex_id"))).alias("_vmap"))


def route_catalogue(routes: DataFrame, nodes: DataFrame, avenues=AVENUES_WEST_TO_EAST) -> DataFrame:
    """Planned routes nested under their origin-destination vertex pair.

    Each route becomes (path_id, path of vertex ids, length, turns); routes of
    one pair are sorted by (length, path) and numbered from 0.  Routes naming
    an unknown node are dropped.
    """
    r = routes.select(split_edges(F.col("edges")).alias("_e")).filter(F.size("_e") > 0)
    node_names = F.concat(F.array(edge_from(F.element_at("_e", 1))),
                          F.transform("_e", lambda e: edge_to(e)))
    vmap = broadcast_if_small(_node_map(nodes))
    with_path = (r.crossJoin(vmap)
                 .select(F.transform(node_names, lambda n: F.element_at(F.col("_vmap"), n)).alias("path"),
                         F.size("_e").cast("int").alias("length"),
                         _turns(F.col("_e"), avenues).alias("turns"))
                 .filter(F.forall("path", lambda v: v.isNotNull())))
    grouped = (with_path.groupBy(F.element_at("path", 1).alias("_src"),
                                 F.element_at("path", -1).alias("_dst"))
               .agg(F.array_sort(F.collect_list(F.struct("length", "path", "turns"))).alias("_r")))
    routes_col = F.transform("_r", lambda s, i: F.struct(
        i.cast("long").alias("path_id"), s["path"].alias("path"), s["length"].alias("length"),
        s["turns"].alias("turns")))
    return grouped.select(F.concat_ws("|", F.col("_src").cast("string"),
                                      F.col("_dst").cast("string")).alias("od"),
                          routes_col.alias("routes"))


def enumerate_routes(edges: DataFrame, nodes: DataFrame, max_nodes: int, min_nodes: int = 5,
                     avenues=AVENUES_WEST_TO_EAST, checkpoint: bool = True) -> DataFrame:
    """Every directed path from a source to a different sink whose every step
    strictly lowers the grid distance to the sink, with ``min_nodes`` to
    ``max_nodes`` nodes.

    Paths grow one edge per round from all (source, sink) pairs at once; the
    network is broadcast, so a round never shuffles the growing path table.
    """
    roles = node_roles(nodes, edges)
    sources = roles.filter(F.col("role").isin("source", "source_sink")).select(
        F.col("id").alias("source"), F.col("vertex_id").alias("source_vertex"))
    sinks = roles.filter(F.col("role").isin("sink", "source_sink")).select(
        F.col("id").alias("sink"), F.col("vertex_id").alias("sink_vertex"))
    vmap = broadcast_if_small(_node_map(nodes))
    net = broadcast_if_small(known_edges(edges, nodes).select(
        F.col("from").alias("current"), F.col("to").alias("_next")).distinct())
    frontier = (sources.crossJoin(broadcast_if_small(sinks))
                .filter(F.col("source") != F.col("sink"))
                .select("source_vertex", "sink_vertex", "sink", F.col("source").alias("current"),
                        F.array(F.col("source")).alias("_names")))
    found = []
    for n_nodes in range(2, max_nodes + 1):
        frontier = (frontier.join(net, "current")
                    .filter(grid_distance(F.col("_next"), F.col("sink"), avenues)
                            < grid_distance(F.col("current"), F.col("sink"), avenues))
                    .select("source_vertex", "sink_vertex", "sink", F.col("_next").alias("current"),
                            F.concat("_names", F.array("_next")).alias("_names")))
        if checkpoint:
            frontier = frontier.checkpoint()
        if n_nodes >= min_nodes:
            found.append(frontier.filter(F.col("current") == F.col("sink")))
        frontier = frontier.filter(F.col("current") != F.col("sink"))
    if not found:
        return sources.sparkSession.createDataFrame(
            [], "source_vertex bigint, sink_vertex bigint, path array<bigint>")
    out = found[0]
    for extra in found[1:]:
        out = out.unionByName(extra)
    return (out.crossJoin(vmap)
            .select("source_vertex", "sink_vertex",
                    F.transform("_names", lambda n: F.element_at(F.col("_vmap"), n)).alias("path")))


def bus_timetable_pairs(lines: DataFrame) -> DataFrame:
    """Timetable rows with the source and sink vertex ids split from the key."""
    return lines.select(
        "busroute",
        F.split_part("busroute", F.lit("|"), F.lit(1)).try_cast("int").alias("source_vertex"),
        F.split_part("busroute", F.lit("|"), F.lit(2)).try_cast("int").alias("sink_vertex"),
        "active_hrs", "start_min", "stops")


def expand_timetable(lines: DataFrame, days=range(0, 14), stop_seconds: int = STOP_SECONDS) -> DataFrame:
    """One departure per line, day and distinct active hour, with timed stops."""
    spark = lines.sparkSession
    day_df = spark.createDataFrame([(int(d),) for d in days], "day int")
    stops = F.transform("stops", lambda s: F.named_struct(F.lit("stop"), s, F.lit("duration"), F.lit(stop_seconds)))
    hours = lines.select("busroute", "start_min", stops.alias("stops"),
                         F.explode(F.array_distinct("active_hrs")).alias("hour"))
    # One row per requested day: bounded by the parameter.
    return (hours.crossJoin(F.broadcast(day_df))
            .select("busroute", "day", "hour",
                    (F.col("day").cast("long") * 86400 + F.col("hour") * 3600
                     + F.col("start_min") * 60).alias("depart"),
                    "stops"))


def index_stops(lines: DataFrame, stops: DataFrame) -> DataFrame:
    """Numeric station ids for timetable stops and each stop's road segment."""
    positioned = lines.select("busroute", F.posexplode("stops").alias("position", "stop"))
    names = positioned.select("stop").distinct()
    ranked = names.withColumn("station_index",
                              (F.dense_rank().over(Window.orderBy("stop")) - 1).cast("int"))
    lanes = stops.select(F.col("id").alias("stop"), edge_of_lane(F.col("lane")).alias("edge"))
    return (positioned.join(broadcast_if_small(ranked), "stop")
            .join(broadcast_if_small(lanes), "stop", "left")
            .select("busroute", F.col("position").cast("int").alias("position"), "stop",
                    "station_index", "edge"))
