"""Departures for the simulator: the laws of demand, the timetable and routes with at most one turn."""

import glob
import os
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from streetflow.functions import draws
from streetflow.functions.grid import AVENUES_WEST_TO_EAST
from streetflow.operators.network import index_nodes
from streetflow.operators.routes import expand_timetable
from streetflow.plans import counts, departures
from streetflow.plans.common import table

EDGE = re.compile(r"^([^_:]+_[0-9]+)to([^_:]+_[0-9]+)$")


@pytest.mark.parametrize("mean", [0.3, 4.0, 130.0])
def test_poisson_numbers_have_their_mean_and_spread(spark, mean):
    n = spark.range(8000).select(draws.poisson(5, "test", F.lit(mean), F.col("id")).alias("n"))
    got = n.agg(F.avg("n"), F.variance("n")).first()
    assert got[0] == pytest.approx(mean, abs=5 * (mean / 8000) ** 0.5)
    assert got[1] == pytest.approx(mean, rel=0.1)


def heading(edge):
    (a, s), (b, t) = [n.split("_") for n in EDGE.match(edge).groups()]
    at = AVENUES_WEST_TO_EAST.index
    return (at(a) < at(b)) - (at(a) > at(b)), (int(s) < int(t)) - (int(s) > int(t))


def test_departures_keep_their_laws(spark, medium_dir, tmp_path):
    rows = departures.plan_departures(spark, medium_dir, str(tmp_path / "a"), day=2, weekday=3).collect()
    assert len({r.id for r in rows}) == len(rows)
    cars, buses = [r for r in rows if r.type != "Bus"], [r for r in rows if r.type == "Bus"]
    planned = {" ".join(r.edges.split()) for r in table(spark, medium_dir, "planned_routes").collect()}
    start = lambda r: EDGE.match(r.edges.split(" ")[0])[1]
    assert all(r.edges in planned and r.stops is None for r in cars)
    assert max(Counter((start(r), r.depart) for r in cars).values()) <= 2
    expected = counts.run_expected_source_demand(spark, medium_dir).filter("weekday = 3").collect()
    mean = sum(r.expected for r in expected if r.node in {EDGE.match(e.split(" ")[0])[1] for e in planned if e})
    assert abs(len(cars) - mean) < 6 * mean ** 0.5 + 1
    by_slot = {(r.node, r.totalmin) for r in expected}
    assert all((start(r), (r.depart - 2 * 86400) // 900 * 15) in by_slot for r in cars)
    shares = Counter(r.type for r in cars)
    assert shares["Car2"] > shares["Car1"] > shares["Car3"] > 0
    lines = table(spark, medium_dir, "bus_lines")
    timetable = {("bus_%s_%d" % (r.busroute, r.depart), tuple(s.stop for s in r.stops)) for r in expand_timetable(lines, [2]).collect()}
    assert buses and {(r.id, tuple(r.stops)) for r in buses} <= timetable
    # All routes with one turn at most, by brute force.
    nodes = {r.id for r in table(spark, medium_dir, "road_nodes").collect()}
    ways = defaultdict(set)
    for r in table(spark, medium_dir, "road_edges").collect():
        if r["from"] in nodes and r["to"] in nodes:
            ways[r["from"]].add((r["id"], r["to"]))
    names = {r.vertex_id: r.id for r in index_nodes(table(spark, medium_dir, "road_nodes")).collect()}

    def routes(at, sink, path, turns):
        if at == sink and path:
            yield len(path), " ".join(path)
            return
        for edge, to in ways[at]:
            more = turns + bool(path and heading(path[-1]) != heading(edge))
            if more <= 1 and edge not in path:
                yield from routes(to, sink, [*path, edge], more)

    best = {}
    for r in lines.collect():
        ends = [names.get(int(v)) for v in r.busroute.split("|")]
        best[r.busroute] = min(routes(*ends, [], 0), default=None)
    driven = {r.id.split("_")[1]: r.edges for r in buses}
    assert driven == {k: v[1] for k, v in best.items() if v and k in driven} and set(driven) == {
        i.split("_")[1] for i, _ in timetable if best[i.split("_")[1]]}
    text = "".join(open(f).read() for f in glob.glob(os.path.join(tmp_path, "a", "xml", "part-*")))
    departs = [int(d) for d in re.findall(r'<vehicle[^>]* depart="(\d+)"', text)]
    assert len(departs) == len(rows) and departs == sorted(departs)
    assert text.count('duration="420"') == sum(len(r.stops) for r in buses)
    again = departures.plan_departures(spark, medium_dir, str(tmp_path / "b"), day=2, weekday=3).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
