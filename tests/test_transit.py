"""Route and timetable queries against expected-result SQL, and route laws."""

import pytest
from pyspark.sql import functions as F

from streetflow.functions.grid import grid_distance
from streetflow.operators.network import index_nodes
from streetflow.operators.routes import enumerate_routes
from streetflow.sources.tables import load_table
from streetflow.plans import transit
from tests.oracle import assert_matches

CASES = [
    ("run_planned_trip_routes", transit.PLANNED_TRIP_ROUTES_SQL),
    ("run_route_metrics", transit.ROUTE_METRICS_SQL),
    ("run_bus_route_endpoints", transit.BUS_ROUTE_ENDPOINTS_SQL),
    ("run_bus_timetable_pairs", transit.BUS_TIMETABLE_PAIRS_SQL),
    ("run_expand_timetable", transit.EXPAND_TIMETABLE_SQL),
    ("run_index_stops", transit.INDEX_STOPS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES)
def test_transit_queries_match_sql(spark, data_root, sf, name, sql):
    d = f"{data_root}/{sf}"
    assert_matches(getattr(transit, name)(spark, d), sql, d)


def test_route_catalogue_is_sorted_and_numbered(spark, medium_dir):
    rows = transit.run_route_catalogue_json(spark, medium_dir).collect()
    assert rows
    for row in rows:
        routes = row.routes
        keys = [(r.length, list(r.path)) for r in routes]
        assert keys == sorted(keys)
        assert [r.path_id for r in routes] == list(range(len(routes)))
        first, last = row.od.split("|")
        assert all(r.path[0] == int(first) and r.path[-1] == int(last) for r in routes)


def test_enumerated_routes_move_towards_the_sink(spark, small_dir):
    edges, nodes = load_table(spark, small_dir, "road_edges"), load_table(spark, small_dir, "road_nodes")
    routes = enumerate_routes(edges, nodes, max_nodes=6, min_nodes=5).collect()
    assert routes
    assert len({tuple(r.path) for r in routes}) == len(routes)
    ids = {r.vertex_id: r.id for r in index_nodes(nodes).collect()}
    pairs = spark.createDataFrame(
        [(ids[a], ids[b], ids[r.path[-1]]) for r in routes for a, b in zip(r.path, r.path[1:])],
        "a string, b string, sink string")
    bad = pairs.filter(grid_distance(F.col("b"), F.col("sink")) >= grid_distance(F.col("a"), F.col("sink")))
    assert bad.count() == 0
    assert all(5 <= len(r.path) <= 6 for r in routes)
