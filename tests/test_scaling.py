"""Steps that must stay cheap however long the trace is."""

import re

import pytest
from pyspark.sql import functions as F

from streetflow.functions.sizing import spread_by
from streetflow.operators.cube import road_observations
from streetflow.operators.edges import interval_counts
from streetflow.operators.matching import distance_to_line, edge_lines, nearest_roads, roads_by_square
from streetflow.operators.network import edge_geometry
from streetflow.plans.common import table


def test_parts_grow_with_the_rows(spark):
    parts = lambda n: spread_by(spark.range(n), "id", rows_per_task=10).rdd.getNumPartitions()
    assert parts(1000) == 100 and parts(2000) == 200


def test_joined_observations_are_shuffled_once(spark, small_dir):
    rows = road_observations(*[table(spark, small_dir, n) for n in ("positions", "road_edges", "road_nodes")])
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\(day#\d+, share", plan)) == 1
    assert not re.search(r"hashpartitioning\([^)]*time#", plan)


def test_observations_are_merged_before_they_are_shuffled(spark, small_dir):
    trace, edges, nodes = [table(spark, small_dir, n) for n in ("positions", "road_edges", "road_nodes")]
    plan = interval_counts(trace, edge_geometry(edges, nodes))._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange hashpartitioning\(edge#[^\n]*\n[ :+-]*(\w+)", plan) == ["HashAggregate"] * 2


def test_distance_uses_the_stored_length_of_a_line(spark):
    far = lambda x, y, *line: spark.range(1).select(distance_to_line(*[F.lit(float(v)) for v in (x, y, *line)])).first()[0]
    assert far(3, 4, 0, 0, 10, 0, 100) == 4
    assert far(13, 4, 0, 0, 10, 0, 100) == pytest.approx(5)
    assert far(3, 4, 0, 0, 0, 0, 0) == 5


def _parallel_roads(spark):
    """Northbound roads a..f, 80 metres apart and 400 metres long."""
    places = [(f"{end}{k}", 80.0 * k, y) for k in range(6) for end, y in (("s", 0.0), ("n", 400.0))]
    roads = [("abcdef"[k], f"s{k}", f"n{k}") for k in range(6)]
    return (spark.createDataFrame(roads, 'id string, `from` string, `to` string'),
            spark.createDataFrame(places, "id string, x double, y double"))


def test_a_position_on_a_road_is_compared_with_that_road_only(spark):
    seen = spark.createDataFrame([(160 // 25, 200 // 25, 0), (240 // 25, 300 // 25, 0)], "sx long, sy long, angle int")
    found = roads_by_square(seen, edge_lines(*_parallel_roads(spark))).orderBy("sx25").collect()
    assert [[road.edge for road in row.roads] for row in found] == [["c"], ["d"]]


def test_nearest_road_at_borders_and_without_a_place_or_an_angle(spark):
    places = [(x, 100.0, 0) for x in (-30.0, 0.0, 25.0, 39.99, 40.0, 40.01, 50.0, 100.0, 125.0, 10_000.0)]
    places += [(160.0, 200.0, 0)] * 2 + [(160.0, 500.0, 359), (160.0, 200.0, 180), (None, 1.0, 0), (1.0, None, 0), (1.0, 1.0, None)]
    trace = spark.createDataFrame(places, "x double, y double, angle int")
    rows = nearest_roads(trace, *_parallel_roads(spark)).select("x", "y", "angle", "edge", "distance").collect()
    found = sorted(repr(tuple(row)) for row in rows)

    def expected(x, y, angle):
        if None in (x, y, angle) or angle == 180:
            return x, y, angle, None, None
        far, road = min((round(((x - 80.0 * k) ** 2 + max(0.0, y - 400) ** 2) ** 0.5, 2), "abcdef"[k]) for k in range(6))
        return x, y, angle, road, far
    assert found == sorted(repr(expected(*place)) for place in places)
