"""Trip queries against expected-result SQL, and small exact cases."""

import pytest

from streetflow.operators import trips
from streetflow.plans import trips as jobs
from tests.oracle import assert_matches

CASES = [
    (jobs.run_origin_destination_flows, jobs.ORIGIN_DESTINATION_FLOWS_SQL),
    (jobs.run_edge_travel_times, jobs.EDGE_TRAVEL_TIMES_SQL),
    (jobs.run_plan_adherence, jobs.PLAN_ADHERENCE_SQL),
    (jobs.run_simulated_vs_counted_flow, jobs.SIMULATED_VS_COUNTED_FLOW_SQL),
    (jobs.run_intersection_turn_flows, jobs.INTERSECTION_TURN_FLOWS_SQL),
    (jobs.run_match_positions_to_roads, jobs.MATCH_POSITIONS_TO_ROADS_SQL),
    (jobs.run_traffic_cube, jobs.TRAFFIC_CUBE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_trip_queries_match_sql(spark, data_root, folder, job, sql):
    d = f"{data_root}/{folder}"
    assert_matches(job(spark, d), sql, d)


def _trace(spark, rows):
    return spark.createDataFrame([(t, v, 0.0, 0.0, lane) for t, v, lane in rows],
                                 "time long, id string, x double, y double, lane string")


def test_returning_to_an_edge_is_a_new_passage(spark):
    lanes = ["A_1toA_2_0", "A_1toA_2_1", ":A_2_0", "A_2toA_1_0", None, "A_1toA_2_0"]
    rows = trips.with_passages(_trace(spark, [(t, "v", lane) for t, lane in enumerate(lanes)])).orderBy("time").collect()
    assert [r.passage for r in rows] == [1, 1, 1, 2, 2, 3]
    assert [r.starts for r in rows] == [True, False, False, True, False, True]


def test_each_plan_status(spark):
    vehicles = spark.createDataFrame([("a", 1.0, "r"), ("b", 2.0, "r"), ("c", 3.0, "r"), ("d", 4.0, "gone"), ("f", 5.0, "none")],
                                     "id string, depart double, route string")
    routes = spark.createDataFrame([("r", " A_1toA_2  A_2toA_3"), ("none", "")], "id string, edges string")
    trace = _trace(spark, [(3, "a", "A_1toA_2_0"), (4, "a", ":A_2_0"), (5, "a", "A_2toA_3_0"), (2, "b", "A_1toA_2_0"),
                           (4, "d", "A_1toA_2_0"), (9, "e", None), (6, "f", ":A_1_0")])
    found = {r.id: (r.status, r.delay, r.planned_edges, r.driven_edges)
             for r in trips.plan_adherence(vehicles, routes, trace).collect()}
    assert found == {"a": ("as_planned", 2.0, 2, 2), "b": ("deviated", 0.0, 2, 1), "c": ("missing", None, 2, None),
                     "d": ("no_route", 0.0, None, 1), "e": ("unplanned", None, None, 0), "f": ("as_planned", 1.0, 0, 0)}
