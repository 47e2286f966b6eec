"""Jams and trip assignment against plain searches over the same tables."""

from collections import defaultdict

import pytest

from streetflow.operators import jams, network, trips
from streetflow.plans import trips as jobs
from streetflow.plans.common import table
from tests.oracle import duckdb_frame

SLOW_CELLS_SQL = """WITH best AS (
  SELECT id, time, type, speed, regexp_replace(lane, '_[0-9]+$', '') AS edge FROM positions
  QUALIFY row_number() OVER (PARTITION BY id, time ORDER BY lane NULLS LAST, x, y, type, speed) = 1)
SELECT time // 900 AS interval, edge, any_value(e.f) AS f, any_value(e.t) AS t, count(*) AS seconds
FROM best JOIN (SELECT DISTINCT e.id AS edge, e."from" AS f, e."to" AS t FROM road_edges e
                JOIN road_nodes a ON a.id = e."from" JOIN road_nodes b ON b.id = e."to") e USING (edge)
WHERE type <> 'Bus' GROUP BY 1, 2 HAVING round(avg(speed), 6) < 5.6"""


def _jams_by_search(cells):
    at = defaultdict(list)
    for c in cells:
        for key in {("edge", c.edge), ("node", c.f), ("node", c.t)}:
            at[key, c.interval].append(c)
    touch = lambda a, b: a.edge == b.edge or a.t == b.f or b.t == a.f
    seen, found = set(), []
    for first in cells:
        if (first.interval, first.edge) in seen:
            continue
        seen.add((first.interval, first.edge))
        jam, todo = [], [first]
        while todo:
            c = todo.pop()
            jam.append(c)
            for key in (("edge", c.edge), ("node", c.f), ("node", c.t)):
                for i in (c.interval - 1, c.interval, c.interval + 1):
                    for other in at[key, i]:
                        if (other.interval, other.edge) not in seen and touch(c, other):
                            seen.add((other.interval, other.edge))
                            todo.append(other)
        start = min((c.interval, c.edge) for c in jam)
        found.append((*start, max(c.interval for c in jam), len({c.edge for c in jam}), len(jam), sum(c.seconds for c in jam)))
    return sorted(found)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jams_match_a_search_over_all_slow_cells(spark, data_root, folder):
    cells = list(duckdb_frame(SLOW_CELLS_SQL, f"{data_root}/{folder}").itertuples(index=False))
    assert sorted(map(tuple, jobs.run_congestion_jams(spark, f"{data_root}/{folder}").collect())) == _jams_by_search(cells)


def test_long_chains_have_one_root(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)]
    found = dict(map(tuple, jams.components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def _square(spark):
    """Two equally short ways from a to d, a longer one by e, and f beyond reach."""
    nodes = spark.createDataFrame([("a", 0.0, 0.0, "t"), ("b", 0.0, 1.1, "t"), ("c", 1.1, 0.0, "t"), ("d", 1.1, 1.1, "t"),
                                   ("e", 5.0, 5.0, "t"), ("f", 9.0, 9.0, "t")], "id string, x double, y double, type string")
    roads = [("a", "b"), ("b", "d"), ("a", "c"), ("c", "d"), ("a", "e"), ("e", "d"), ("f", "a")]
    return spark.createDataFrame([(f, t, f"{f}{t}", "1L25") for f, t in roads], "`from` string, `to` string, id string, type string"), nodes


def test_trips_split_over_equally_short_routes(spark):
    edges, nodes = _square(spark)
    rows = [("v", 1, "ab_0"), ("v", 2, "bd_0"), ("w", 1, "ae_0"), ("w", 2, "ed_0"), ("u", 5, "cd_0"), ("n", 1, "cd_0"), ("n", 2, "fa_0")]
    trace = spark.createDataFrame([(i, t, 0.0, 0.0, lane) for i, t, lane in rows + rows[:2]],
                                  "id string, time long, x double, y double, lane string")
    found = {r.edge: (r.assigned, r.driven) for r in trips.trip_assignment(trace, edges, nodes, parts=3).collect()}
    assert found == {"ab": (1.0, 1), "bd": (1.0, 1), "ac": (1.0, 0), "cd": (2.0, 2), "ae": (0.0, 1), "ed": (0.0, 1), "fa": (0.0, 1)}


def test_assigned_length_equals_the_shortest_lengths(spark, small_dir):
    """Every connected trip loads exactly its shortest length."""
    nodes, edges = table(spark, small_dir, "road_nodes"), table(spark, small_dir, "road_edges")
    length = {r.edge_id: r.edge_length for r in network.edge_geometry(edges, nodes).collect()}
    ways = [(r.from_vertex_id, r.to_vertex_id, length[r.edge_id]) for r in network.resolve_edges(edges, nodes).collect()]
    vertices = range(nodes.count())
    far = {(a, b): 0.0 if a == b else float("inf") for a in vertices for b in vertices}
    wanted = trips.trip_endpoints(table(spark, small_dir, "positions"), edges, nodes).collect()
    for a in {r.start_vertex_id for r in wanted}:
        better = True
        while better:
            better = False
            for f, t, n in ways:
                if far[a, f] + n < far[a, t] - 1e-9:
                    far[a, t], better = far[a, f] + n, True
    total = sum(far[r.start_vertex_id, r.stop_vertex_id] for r in wanted if far[r.start_vertex_id, r.stop_vertex_id] < float("inf"))
    assigned = sum(r.assigned * length[r.edge] for r in jobs.run_trip_assignment(spark, small_dir).collect())
    assert total > 0 and assigned == pytest.approx(total, rel=1e-9)
