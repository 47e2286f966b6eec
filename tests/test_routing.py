"""Shortest paths: a nine-node grid, a brute-force check on random weights, ties, zero weights and unreachable sinks."""

import heapq
import random
import re

import pytest

from pyspark.sql import functions as F

from streetflow.operators import routing as ro
from streetflow.operators.network import index_nodes, resolve_edges
from streetflow.plans import routing
from streetflow.plans.panel import stored_panel
from streetflow.sources.tables import load_table

# A grid of three avenues by three streets: avenues run north, streets east and, on street 2, also west.
AVENUES, STREETS = "PQR", (1, 2, 3)
NODE_NAMES = [f"{a}_{s}" for a in AVENUES for s in STREETS]
EDGES = ([f"{a}_{s}to{a}_{s + 1}" for a in AVENUES for s in (1, 2)]
         + [f"{a}_{s}to{b}_{s}" for a, b in zip(AVENUES, AVENUES[1:]) for s in STREETS]
         + [f"{b}_2to{a}_2" for a, b in zip(AVENUES, AVENUES[1:])])


def _weighted(spark, weights_by_slot):
    vid = {n: i for i, n in enumerate(NODE_NAMES)}
    rows = []
    for slot, weights in weights_by_slot.items():
        for edge, w in weights.items():
            a, b = edge.split("to")
            rows.append((slot, edge, vid[a], vid[b], float(w)))
    return spark.createDataFrame(rows, "slot long, edge_id string, from_vertex_id long, "
                                       "to_vertex_id long, weight double")


def test_cheapest_detour_and_missing_edge(spark):
    direct = {e: 5 for e in EDGES}
    detour = direct | {"P_1toP_2": 1, "P_2toQ_2": 1, "Q_2toQ_3": 1, "Q_3toR_3": 1}
    cut = {e: 1 for e in EDGES if not e.endswith("toR_3")}
    out = {r.slot: r for r in ro.shortest_path(_weighted(spark, {0: detour, 1: cut}), 0, 8).collect()}
    assert (out[0].path, out[0].cost, out[0].hops) == ("P_1toP_2 P_2toQ_2 Q_2toQ_3 Q_3toR_3", 4, 4)
    assert (out[1].path, out[1].cost, out[1].hops) == (None, None, None)


def test_zero_weights_prefer_fewer_hops_then_smaller_path(spark):
    row = ro.shortest_path(_weighted(spark, {0: {e: 0 for e in EDGES}}), 0, 8).first()
    assert (row.cost, row.hops, row.path) == (0, 4, "P_1toP_2 P_2toP_3 P_3toQ_3 Q_3toR_3")


def test_missing_weights_stay_missing(spark):
    nodes = spark.createDataFrame([("P_1", 0.0, 0.0, "x"), ("P_2", 0.0, 9.0, "x")], "id string, x double, y double, type string")
    edges = spark.createDataFrame([("P_1", "P_2", "P_1toP_2", "4L25")], "from string, to string, id string, type string")
    weights = spark.createDataFrame([("known", "P_1toP_2", -1.0), ("unknown", "P_1toP_2", None)],
                                    "slot string, edge string, weight double")
    weighted = ro.weight_edges(weights, edges, nodes, default=None)
    assert [(r.slot, r.weight) for r in weighted.collect()] == [("known", 0.0)]


def _all_paths(edges, source, sink):
    out = []

    def walk(node, seen, path):
        if node == sink:
            out.append(list(path))
            return
        for e, (a, b) in edges.items():
            if a == node and b not in seen:
                walk(b, seen | {b}, path + [e])
    walk(source, {source}, [])
    return out


@pytest.mark.parametrize("seed, region", [(1, 2000), (2, 4), (3, 1)])
def test_matches_brute_force_on_random_integer_weights(spark, seed, region):
    rng = random.Random(seed)
    slots = {k: {e: rng.randint(0, 3) for e in EDGES} for k in range(4)}
    vid = {n: i for i, n in enumerate(NODE_NAMES)}
    ends = {e: tuple(vid[x] for x in e.split("to")) for e in EDGES}
    dist = ro.shortest_distances(_weighted(spark, slots), spark.createDataFrame(
        [(k, 0) for k in slots], "slot long, source_vertex long"), region_vertices=region).collect()
    got = {(r.slot, r.vertex): (r.cost, r.hops, r.path) for r in dist}
    for slot, weights in slots.items():
        for target in range(len(NODE_NAMES)):
            if target == 0:
                continue
            paths = _all_paths(ends, 0, target)
            if not paths:
                assert (slot, target) not in got
                continue
            best = min((sum(weights[e] for e in p), len(p), " ".join(p)) for p in paths)
            assert got[(slot, target)] == best


def test_no_edge_can_shorten_a_final_distance(spark):
    rng = random.Random(7)
    slots = {0: {e: rng.random() for e in EDGES}}
    weighted = _weighted(spark, slots)
    dist = {r.vertex: r.cost for r in ro.shortest_distances(
        weighted, spark.createDataFrame([(0, 0)], "slot long, source_vertex long")).collect()}
    for e in weighted.collect():
        if e.from_vertex_id in dist and e.to_vertex_id in dist:
            assert dist[e.from_vertex_id] + e.weight >= dist[e.to_vertex_id] - 1e-12
    assert dist


def _dijkstra(adjacency, source):
    best = {source: (0.0, 0, "")}
    heap = [(0.0, 0, "", source)]
    done = set()
    while heap:
        cost, hops, path, node = heapq.heappop(heap)
        if node in done:
            continue
        done.add(node)
        for edge, nxt, w in adjacency.get(node, []):
            cand = (cost + w, hops + 1, edge if not path else path + " " + edge)
            if nxt not in best or cand < best[nxt]:
                best[nxt] = cand
                heapq.heappush(heap, (*cand, nxt))
    return best


def test_observed_routes_match_a_local_search(spark, small_dir):
    interval = routing.DEFAULT_INTERVAL
    nodes = load_table(spark, small_dir, "road_nodes")
    graph = resolve_edges(load_table(spark, small_dir, "road_edges"), nodes)
    weights = stored_panel(spark, small_dir).filter(F.col("interval_id") == interval).select(
        F.col("edge").alias("edge_id"), "t_0_density")
    adjacency = {}
    for r in graph.join(weights, "edge_id", "left").collect():
        adjacency.setdefault(r.from_vertex_id, []).append(
            (r.edge_id, r.to_vertex_id, max(r.t_0_density or 0.0, 0.0)))
    vid = {r.id: r.vertex_id for r in index_nodes(nodes).collect()}
    best = _dijkstra(adjacency, vid[routing.DEFAULT_SOURCE])
    dist = {r.node_id: r for r in routing.shortest_distances(spark, small_dir).collect()}
    for name, v in vid.items():
        if v in best:
            assert dist[name].distance == pytest.approx(best[v][0], abs=1e-12)
            assert dist[name].hops == best[v][1]
        else:
            assert dist[name].distance is None
    route = routing.run_observed_shortest_path(spark, small_dir).first()
    want = best.get(vid[routing.DEFAULT_SINK])
    assert (route.cost, route.hops, route.path) == (pytest.approx(want[0]), want[1], want[2])
    edges = route.path.split(" ")
    ends = [re.match(r"^([^_:]+_[0-9]+)to([^_:]+_[0-9]+)$", e).groups() for e in edges]
    assert all(a[1] == b[0] for a, b in zip(ends, ends[1:]))


def test_forecast_route_never_beats_the_true_best(spark, small_dir):
    rows = routing.route_cost_comparison(spark, small_dir, day=3).collect()
    assert len(rows) == 96
    for r in rows:
        if r.actual_cost is not None and r.predicted_route_true_cost is not None:
            assert r.regret >= -1e-12
            assert r.predicted_route_true_cost == pytest.approx(r.actual_cost + r.regret)


def test_routes_from_an_odd_weight_file(spark, tmp_path):
    nodes = spark.createDataFrame([(n, float("PQR".index(n[0])), float(n[2]), "x") for n in NODE_NAMES],
                                  "id string, x double, y double, type string")
    edges = spark.createDataFrame([(*e.split("to"), e, "2L25") for e in EDGES], "from string, to string, id string, type string")
    # Made up for the test: a byte-order mark, repeated rows, values that are no numbers.
    all_of = lambda t, w: [f"{t},{e},{w}" for e in EDGES]
    lines = (all_of("08:00", 2) + ["08:00,P_1toP_2,0.5", "08:00,P_1toP_2,9", "08:00,nowhere,0", "08:00,P_1toQ_1,-1", "08:00,P_1toQ_1,1d"]
             + ["8:00,P_1toP_2,1", " late,P_1toP_2,", "late,P_1toP_2,NaN"] + [r for r in all_of("10:00", "1e0") if "P_1toP_2" not in r])
    random.Random(1).shuffle(lines)
    path, out = tmp_path / "weights.csv", str(tmp_path / "routes")
    path.write_text("﻿timestamp,id,density\n" + "\n".join(lines) + "\n")
    found = {r.timestamp: (r.path, r.hops, r.cost) for r in routing.routes_from_weight_file(spark, str(path), edges, nodes, out).collect()}
    assert found == {"08:00": ("P_1toP_2 P_2toP_3 P_3toQ_3 Q_3toR_3", 4, 6.5), "8:00": (None,) * 3, " late": (None,) * 3, "late": (None,) * 3,
                     "10:00": ("P_1toQ_1 Q_1toQ_2 Q_2toQ_3 Q_3toR_3", 4, 4.0)}
    assert spark.read.csv(out, header=True).count() == 5
