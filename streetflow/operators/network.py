"""Road-network operators: vertex numbering, edge resolution, geometry, flags
and node roles.

The network is a dimension: a few hundred nodes and edges whose size does not
grow with the traces, so joins against it are broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetflow.functions.lanes import avenue_of, lane_from_node, lane_to_node, street_of
from streetflow.functions.sizing import broadcast_if_small

# Roads of the simulated grid that form its outer boundary, and the roads on
# which traffic runs both ways.
BORDER_AVENUES = ("12", "Ashton")
BORDER_STREETS = ("60", "88")
TWO_WAY_AVENUES = ("Beacon",)
TWO_WAY_STREETS = ("64", "72", "81")


def index_nodes(nodes: DataFrame) -> DataFrame:
    """Add ``vertex_id``: the node's rank from 0 in (x, y, id) order.

    The node table is a fixed-size dimension, so the unpartitioned ranking
    window runs over a few hundred rows only.
    """
    w = Window.orderBy("x", "y", "id")
    return nodes.withColumn("vertex_id", (F.row_number().over(w) - 1).cast("long"))


def known_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges whose both ends are nodes of ``nodes``, one row per edge id."""
    ids = broadcast_if_small(nodes.select(F.col("id").alias("_node")).distinct())
    return (edges.dropDuplicates(["id"])
            .join(ids.withColumnRenamed("_node", "from"), "from", "left_semi")
            .join(ids.withColumnRenamed("_node", "to"), "to", "left_semi"))


def resolve_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges with the vertex ids of both ends; edges with an unknown end drop."""
    vertices = broadcast_if_small(index_nodes(nodes).select("id", "vertex_id"))
    return (edges.dropDuplicates(["id"])
            .join(vertices.select(F.col("id").alias("from"),
                                  F.col("vertex_id").alias("from_vertex_id")), "from")
            .join(vertices.select(F.col("id").alias("to"),
                                  F.col("vertex_id").alias("to_vertex_id")), "to")
            .select(F.col("id").alias("edge_id"), "from", "to",
                    "from_vertex_id", "to_vertex_id"))


def edge_geometry(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Lane count, Euclidean length and area (length x lanes) of known edges."""
    ends = broadcast_if_small(nodes.select("id", "x", "y"))
    a = ends.select(F.col("id").alias("from"), F.col("x").alias("_fx"), F.col("y").alias("_fy"))
    b = ends.select(F.col("id").alias("to"), F.col("x").alias("_tx"), F.col("y").alias("_ty"))
    lanes = F.substring("type", 1, 1).cast("int")
    length = F.sqrt(F.pow(F.col("_fx") - F.col("_tx"), 2) + F.pow(F.col("_fy") - F.col("_ty"), 2))
    return (edges.dropDuplicates(["id"]).join(a, "from").join(b, "to")
            .select(F.col("id").alias("edge_id"), "from", "to",
                    lanes.alias("numLanes"), length.alias("edge_length"))
            .withColumn("edge_area", F.col("edge_length") * F.col("numLanes")))


def _on_road(from_col, to_col, avenues, streets):
    same_avenue = avenue_of(from_col) == avenue_of(to_col)
    same_street = street_of(from_col) == street_of(to_col)
    return ((same_avenue & avenue_of(from_col).isin(*avenues))
            | (same_street & street_of(from_col).isin(*streets)))


def edge_flags(edges: DataFrame, border_avenues=BORDER_AVENUES, border_streets=BORDER_STREETS,
               two_way_avenues=TWO_WAY_AVENUES, two_way_streets=TWO_WAY_STREETS) -> DataFrame:
    """0/1 flags: the edge lies on a border road; the edge lies on a two-way road.

    An edge lies on a road when both of its ends are on it.  Every edge is
    flagged, including edges with an unknown end.
    """
    f, t = F.col("from"), F.col("to")
    return (edges.dropDuplicates(["id"])
            .select(F.col("id").alias("edge_id"),
                    _on_road(f, t, border_avenues, border_streets).cast("int").alias("border_edge"),
                    _on_road(f, t, two_way_avenues, two_way_streets).cast("int").alias("two_way_edge")))


def interior_nodes(nodes: DataFrame, border_avenues=BORDER_AVENUES,
                   border_streets=BORDER_STREETS) -> DataFrame:
    """Nodes on no border road, with their vertex ids: incident candidates."""
    indexed = index_nodes(nodes)
    return (indexed.filter(~avenue_of(F.col("id")).isin(*border_avenues)
                           & ~street_of(F.col("id")).isin(*border_streets))
            .select("id", "x", "y", "vertex_id"))


def node_sides(nodes: DataFrame, corners: str = "west_east", west="12", east="Ashton",
               south="60", north="88") -> DataFrame:
    """Border side of each node; ``corners`` says which pair claims corners."""
    av, st = avenue_of(F.col("id")), street_of(F.col("id"))
    we = F.when(av == west, "west").when(av == east, "east")
    sn = F.when(st == south, "south").when(st == north, "north")
    side = F.coalesce(we, sn) if corners == "west_east" else F.coalesce(sn, we)
    return nodes.withColumn("side", side)


def node_roles(nodes: DataFrame, edges: DataFrame, two_way_avenues=TWO_WAY_AVENUES,
               two_way_streets=TWO_WAY_STREETS, west="12", east="Ashton",
               south="60", north="88") -> DataFrame:
    """Role of each node for demand generation.

    A border node on a two-way road is ``source_sink``; otherwise ``source``
    when one of its out-edges leads off its side's road, else ``sink``.  Other
    nodes are ``inner``.  West and east claim the corners.
    """
    sided = node_sides(index_nodes(nodes), "west_east", west, east, south, north)
    av, st = avenue_of(F.col("id")), street_of(F.col("id"))
    on_two_way = av.isin(*two_way_avenues) | st.isin(*two_way_streets)
    side_road = (F.when(F.col("side").isin("west", "east"), avenue_of(F.col("to")))
                 .otherwise(street_of(F.col("to"))))
    own_road = (F.when(F.col("side").isin("west", "east"), avenue_of(F.col("from")))
                .otherwise(street_of(F.col("from"))))
    out = (known_edges(edges, nodes).select("from", "to")
           .join(broadcast_if_small(sided.select(F.col("id").alias("from"), "side")), "from")
           .filter(F.col("side").isNotNull())
           .groupBy("from").agg(F.bool_or(side_road != own_road).alias("leaves_side")))
    role = (F.when(F.col("side").isNull(), "inner")
            .when(on_two_way, "source_sink")
            .when(F.coalesce(F.col("leaves_side"), F.lit(False)), "source")
            .otherwise("sink"))
    return (sided.join(out.withColumnRenamed("from", "id"), "id", "left")
            .select("id", "vertex_id", "side", role.alias("role")))


def lane_nodes(trace: DataFrame) -> DataFrame:
    """Add the from-node and to-node of each row's lane (NULL in junctions)."""
    return (trace.withColumn("from_node", lane_from_node(F.col("lane")))
            .withColumn("to_node", lane_to_node(F.col("lane"))))


def match_trace_to_graph(trace: DataFrame, nodes: DataFrame) -> DataFrame:
    """Attach start and stop vertex ids of each row's lane.

    Rows in junctions, with NULL lanes or naming unknown nodes drop out.  The
    node table is broadcast, so the trace is never shuffled.
    """
    vertices = broadcast_if_small(index_nodes(nodes).select("id", "vertex_id"))
    return (lane_nodes(trace)
            .join(vertices.select(F.col("id").alias("from_node"),
                                  F.col("vertex_id").alias("start_vertex_id")), "from_node")
            .join(vertices.select(F.col("id").alias("to_node"),
                                  F.col("vertex_id").alias("stop_vertex_id")), "to_node"))
