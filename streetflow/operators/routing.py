"""Least-weight routes on the directed road graph.

The graph is cut into regions of a bounded number of vertices.  A task searches
one region of one slot (for example an interval) at a time, from the vertices
where routes enter it, and hands on the routes that leave it.  Regions with a
better entry are searched again until none improves, so a round crosses a whole
region, and many slots advance together in one job.

Ties are broken by (cost, hops, path), where the path is the space-separated
edge ids; a space sorts before every character of an edge id, so comparing
these strings compares the edge sequences.  Ties on hops also rule out
zero-weight cycles.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetflow.operators.network import index_nodes, resolve_edges
from streetflow.functions.sizing import broadcast_if_small

# Vertices of one region: neighbours in the order of coordinates.
REGION_VERTICES = 2_000
LABEL = "vertex long, cost double, hops int, path string, parent long"


def non_negative(weight: Column) -> Column:
    """Negative weights count as 0; a missing weight stays missing."""
    return F.when(weight.isNotNull(), F.greatest(weight.cast("double"), F.lit(0.0)))


def weight_edges(weights: DataFrame, edges: DataFrame, nodes: DataFrame,
                 weight_col: str = "weight", edge_col: str = "edge",
                 default: float | None = 0.0) -> DataFrame:
    """Resolved edges with a non-negative weight per slot.

    ``weights`` holds (slot, edge, weight); negative weights become 0.  Edges
    without a weight in a slot, or with a NULL one, get ``default`` (dropped when None).
    """
    graph = broadcast_if_small(resolve_edges(edges, nodes))
    w = weights.select("slot", F.col(edge_col).alias("edge_id"),
                       non_negative(F.col(weight_col)).alias("weight"))
    if default is None:
        joined = w.filter(F.col("weight").isNotNull()).join(graph, "edge_id")
    else:
        spine = weights.select("slot").distinct().crossJoin(graph)
        joined = (spine.join(w, ["slot", "edge_id"], "left")
                  .withColumn("weight", F.coalesce(F.col("weight"), F.lit(float(default)))))
    return joined.select("slot", "edge_id", "from_vertex_id", "to_vertex_id", "weight")


def _search_region(key: tuple, entries: pd.DataFrame, edges: pd.DataFrame, size: int,
                   wanted: set[int] | None) -> pd.DataFrame:
    """Best routes from the entries to every vertex of a region and to the first vertices beyond it."""
    slot, region = key
    ways: dict[int, list] = {}
    for start, *way in zip(edges["from_vertex_id"], edges["edge_id"], edges["to_vertex_id"], edges["weight"]):
        ways.setdefault(start, []).append(way)
    heap = list(zip(entries["cost"], entries["hops"], entries["path"], entries["vertex"], entries["parent"]))
    heapq.heapify(heap)
    done, found = set(), []
    while heap:
        cost, hops, path, vertex, parent = heapq.heappop(heap)
        if vertex in done:
            continue
        done.add(vertex)
        inside = vertex // size == region
        found.append((slot, vertex, cost, hops, path if not inside or wanted is None or vertex in wanted else None,
                      parent, inside))
        for edge, end, weight in ways.get(vertex, ()):
            if end not in done:
                heapq.heappush(heap, (cost + weight, hops + 1, f"{path} {edge}" if path else edge, end, vertex))
    return pd.DataFrame(found, columns=["slot", "vertex", "cost", "hops", "path", "parent", "inside"])


def shortest_distances(weighted: DataFrame, sources: DataFrame, paths_to: list[int] | None = None,
                       region_vertices: int = REGION_VERTICES) -> DataFrame:
    """Best (cost, hops, path, parent) from each slot's source to every vertex
    it reaches; unreached vertices have no row.

    ``weighted``: (slot, edge_id, from_vertex_id, to_vertex_id, weight >= 0).
    ``sources``: (slot, source_vertex).  With ``paths_to``, only the routes to
    these vertices are spelled out; other rows have a null path.
    """
    region = lambda vertex: F.floor(vertex / region_vertices).cast("long").alias("region")
    slot_type = weighted.schema["slot"].dataType.simpleString()
    wanted = None if paths_to is None else set(paths_to)
    place, label = ["slot", "region"], ["vertex", "cost", "hops", "path", "parent"]
    edges = weighted.select("slot", region(F.col("from_vertex_id")), "from_vertex_id", "edge_id", "to_vertex_id", "weight")
    source = F.col("source_vertex").cast("long")
    # Parent -1 stands for none.
    entries = better = sources.select("slot", region(source), source.alias("vertex"), F.lit(0.0).alias("cost"), F.lit(0).alias("hops"),
                                      F.lit("").alias("path"), F.lit(-1).cast("long").alias("parent"))
    labels = None
    while True:
        # Only regions with a new or better entry are searched, from all their entries.
        active = better.select(place).distinct()
        starts = entries.join(active, place, "left_semi").withColumnsRenamed({"slot": "in_slot", "region": "in_region"})
        reached = (starts.groupBy("in_slot", "in_region").cogroup(edges.join(active, place, "left_semi").groupBy(place))
                   .applyInPandas(lambda key, a, b: _search_region(key, a, b, region_vertices, wanted),
                                  f"slot {slot_type}, {LABEL}, inside boolean").checkpoint())
        inside = reached.filter("inside").select("slot", region(F.col("vertex")), *label)
        labels = inside if labels is None else labels.join(active, place, "left_anti").unionByName(inside).checkpoint()
        beyond = reached.filter("not inside")
        if beyond.isEmpty():
            break
        if labels is inside:
            edges = edges.checkpoint()
        order = F.struct("cost", "hops", "path", "parent")
        best = beyond.groupBy("slot", "vertex").agg(F.min(order).alias("b")).select("slot", region(F.col("vertex")), "vertex", "b.*")
        known = entries.select("slot", "vertex", order.alias("known"))
        better = (best.join(known, ["slot", "vertex"], "left").filter(F.col("known").isNull() | (order < F.col("known")))
                  .select("slot", "region", *label).checkpoint())
        if better.isEmpty():
            break
        entries = entries.join(better, ["slot", "vertex"], "left_anti").select(better.columns).unionByName(better).checkpoint()
    return labels.select("slot", "vertex", "cost", "hops", "path", F.when(F.col("parent") >= 0, F.col("parent")).alias("parent"))


def shortest_path(weighted: DataFrame, source_vertex: int, sink_vertex: int,
                  slots: DataFrame | None = None) -> DataFrame:
    """Route, hop count and cost from source to sink in every slot.

    One row per slot; an unreachable sink gives NULL path, hops and cost.
    """
    slot_df = slots if slots is not None else weighted.select("slot").distinct()
    sources = slot_df.select("slot", F.lit(int(source_vertex)).cast("long").alias("source_vertex"))
    dist = shortest_distances(weighted, sources, paths_to=[int(sink_vertex)])
    at_sink = dist.filter(F.col("vertex") == int(sink_vertex)).select("slot", "path", "hops", "cost")
    return slot_df.join(at_sink, "slot", "left")


def vertex_of(nodes: DataFrame, node_id: str) -> int | None:
    """Vertex id of one named node (a single-row lookup)."""
    row = index_nodes(nodes).filter(F.col("id") == node_id).select("vertex_id").first()
    return None if row is None else int(row[0])
