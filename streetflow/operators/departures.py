"""One day's departures for the simulator: cars drawn from expected demand, buses from the timetable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetflow.functions import draws
from streetflow.functions.clock import INTERVAL_SECONDS, SECONDS_PER_DAY
from streetflow.functions.grid import edge_from, travel_direction
from streetflow.functions.ordered import cumulative_sums
from streetflow.functions.sizing import broadcast_if_small
from streetflow.operators.network import node_roles, resolve_edges
from streetflow.operators.routes import STOP_SECONDS, bus_timetable_pairs, expand_timetable, split_edges
from streetflow.operators.routing import shortest_distances

# Chances of the car types, as upper bounds of a uniform draw.
CAR_TYPES = (("Car1", 0.3), ("Car2", 0.9), ("Car3", 1.0))
# Cars that can leave one node in the same second.
PER_SECOND = 2
DIRECTIONS = ("N", "S", "E", "W")
DEPARTURE_COLUMNS = ["id", "depart", "type", "edges", "stops"]


def numbered_routes(routes: DataFrame) -> DataFrame:
    """(start, edges, number) of each planned route with edges: routes of one start have numbers in a row."""
    edges = split_edges(F.col("edges"))
    rows = (routes.select("id", edges.alias("e")).filter(F.size("e") > 0)
            .select(edge_from(F.element_at("e", 1)).alias("start"), F.array_join("e", " ").alias("edges"), "id")
            .filter(F.col("start").isNotNull())
            .withColumns({"order": F.concat_ws("\x00", "start", "id"), "number": F.lit(1).cast("long")}))
    return cumulative_sums(rows, "order", ["number"]).select("start", "edges", F.col("number_cum").alias("number"))


def car_departures(demand: DataFrame, nodes: DataFrame, edges: DataFrame, routes: DataFrame, day: int, weekday: int,
                   seed: int) -> DataFrame:
    """Cars that leave the grid's sources: a Poisson number for each node and quarter hour, on random planned routes.

    ``demand`` has (node_id, weekday, totalmin, expected).  At most two cars leave
    a node in one second.
    """
    planned = numbered_routes(routes).checkpoint()
    starts = planned.groupBy("start").agg(F.min("number").alias("first"), F.count("*").alias("n_routes"))
    sources = (node_roles(nodes, edges).filter(F.col("role").isin("source", "source_sink"))
               .select(F.col("vertex_id").alias("node_id"), F.col("id").alias("start")).join(starts, "start"))
    slot = [F.lit(day), F.col("start"), F.col("totalmin")]
    places = F.array_sort(F.transform(F.sequence(F.lit(0), F.lit(INTERVAL_SECONDS * PER_SECOND - 1)),
                                      lambda place: F.struct(draws.uniform(seed, "second", place, *slot).alias("u"), place.alias("place"))))
    cars = (demand.filter(F.col("weekday") == weekday).join(broadcast_if_small(sources), "node_id")
            .withColumn("n", F.least(draws.poisson(seed, "cars", F.col("expected"), *slot), F.lit(INTERVAL_SECONDS * PER_SECOND)))
            .filter("n > 0").select("start", "totalmin", "first", "n_routes", F.explode(F.slice(places, F.lit(1), F.col("n"))["place"]).alias("place")))
    own = [*slot, F.col("place")]
    drawn = draws.uniform(seed, "type", *own)
    kind = F.coalesce(*[F.when(drawn < bound, name) for name, bound in CAR_TYPES])
    number = F.col("first") + F.floor(draws.uniform(seed, "route", *own) * F.col("n_routes"))
    depart = F.lit(day * SECONDS_PER_DAY).cast("long") + F.col("totalmin") * 60 + F.floor(F.col("place") / PER_SECOND)
    return (cars.select(F.concat_ws("_", F.lit("car"), "start", F.col("totalmin").cast("string"), F.col("place").cast("string")).alias("id"),
                        depart.alias("depart"), kind.alias("type"), number.alias("number"), F.lit(None).cast("array<string>").alias("stops"))
            .join(planned.select("number", "edges"), "number").select(DEPARTURE_COLUMNS))


def line_routes(lines: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(busroute, edges): the route with fewest edges and at most one turn from each line's source to its sink.

    Routes are searched on a graph of vertex, direction and turns so far.  Lines
    without such a route have no row.
    """
    # A state's number: ten for each vertex, two for each direction (0: none yet), one for each turn.
    state = lambda vertex, direction, turns: vertex.cast("long") * 10 + direction * 2 + turns
    ahead = F.array_position(F.array(*map(F.lit, DIRECTIONS)), travel_direction(F.col("from"), F.col("to"))).cast("int")
    steps = (resolve_edges(edges, nodes)
             .withColumns({"ahead": F.coalesce(ahead, F.lit(0)), "before": F.explode(F.sequence(F.lit(0), F.lit(len(DIRECTIONS))))})
             .withColumn("turns", F.explode(F.array(F.lit(0), F.lit(1)))))
    turned = ((F.col("ahead") != F.col("before")) & (F.col("ahead") > 0) & (F.col("before") > 0)).cast("int")
    graph = (steps.filter(F.col("turns") + turned <= 1)
             .select("edge_id", state(F.col("from_vertex_id"), F.col("before"), F.col("turns")).alias("from_vertex_id"),
                     state(F.col("to_vertex_id"), F.col("ahead"), F.col("turns") + turned).alias("to_vertex_id"), F.lit(1.0).alias("weight")))
    ends = bus_timetable_pairs(lines).select("busroute", "source_vertex", "sink_vertex").dropna().distinct()
    start = ends.select(F.col("source_vertex").cast("long").alias("slot")).distinct()
    sinks = [r[0] for r in ends.select("sink_vertex").distinct().collect()]
    found = shortest_distances(start.crossJoin(broadcast_if_small(graph)), start.select("slot", state(F.col("slot"), F.lit(0), F.lit(0)).alias("source_vertex")),
                               paths_to=[v * 10 + s for v in sinks for s in range(10)])
    best = (found.filter("path <> ''").groupBy(F.col("slot").alias("source_vertex"), F.floor(F.col("vertex") / 10).alias("sink_vertex"))
            .agg(F.min(F.struct("cost", "path")).alias("b")))
    return ends.join(best, ["source_vertex", "sink_vertex"]).select("busroute", F.col("b.path").alias("edges"))


def bus_departures(lines: DataFrame, nodes: DataFrame, edges: DataFrame, day: int) -> DataFrame:
    """The timetable's departures of one day, with their stops, for every line that has a route."""
    return (expand_timetable(lines, [day]).join(line_routes(lines, nodes, edges), "busroute")
            .select(F.concat_ws("_", F.lit("bus"), "busroute", F.col("depart").cast("string")).alias("id"), "depart",
                    F.lit("Bus").alias("type"), "edges", F.col("stops.stop").alias("stops")))


def _attribute(name: str, value: Column) -> Column:
    text = value.cast("string")
    for char, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
        text = F.replace(text, F.lit(char), F.lit(entity))
    return F.concat(F.lit(f' {name}="'), text, F.lit('"'))


def write_departures_xml(departures: DataFrame, path: str, stop_seconds: int = STOP_SECONDS) -> None:
    """One simulator file: the distinct routes, then all vehicles in the order of their departure.

    The simulator reads a single file, so one task writes it, row by row.
    """
    routes = departures.groupBy("edges").agg(F.min("id").alias("route"))
    stop = lambda s: F.concat(F.lit("<stop"), _attribute("busStop", s), F.lit(f' duration="{stop_seconds}"/>'))
    stops = F.coalesce(F.array_join(F.transform("stops", stop), ""), F.lit(""))
    vehicle = F.concat(F.lit("<vehicle"), _attribute("id", F.col("id")), _attribute("type", F.col("type")), _attribute("route", F.col("route")),
                       _attribute("depart", F.col("depart")), F.lit(">"), stops, F.lit("</vehicle>"))
    route = F.concat(F.lit("<route"), _attribute("id", F.col("route")), _attribute("edges", F.col("edges")), F.lit("/>"))
    line = lambda part, depart, id_, text: [F.lit(part).alias("part"), depart.cast("long").alias("depart"), id_.alias("id"), text.alias("text")]
    none = F.lit(None)
    tags = departures.sparkSession.createDataFrame([(0, None, "", "<routes>"), (3, None, "", "</routes>")], "part int, depart long, id string, text string")
    (tags.unionByName(routes.select(*line(1, none, F.col("route"), route)))
     .unionByName(departures.join(routes, "edges").select(*line(2, F.col("depart"), F.col("id"), vehicle)))
     .coalesce(1).sortWithinPartitions("part", "depart", "id").select("text").write.text(path))
