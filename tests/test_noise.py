"""Trace perturbation: incident laws, repeatable loss, the stall rule."""

import math
import re

from pyspark.sql import functions as F

from streetflow.operators import perturb as pt
from streetflow.operators.network import interior_nodes
from streetflow.plans import noise
from streetflow.sources.tables import load_table

TRACE_SCHEMA = ("time long, id string, x double, y double, angle int, type string, lane string")


def test_incident_laws(spark, medium_dir):
    inc = noise.run_sample_incidents(spark, medium_dir, seed=11).collect()
    interior = {r.id for r in interior_nodes(load_table(spark, medium_dir, "road_nodes")).collect()}
    per_day = {}
    for r in inc:
        per_day.setdefault(r.day, []).append(r.idx)
        length = r.accident_end_time - r.accident_start_time
        assert 180 <= length <= 539
        lo, hi = (25200, 36000) if r.idx % 2 == 0 else (50400, 68400)
        assert lo <= r.accident_start_time and r.accident_end_time <= hi
        assert r.to_node in interior
    assert all(2 <= len(v) <= 5 and sorted(v) == list(range(len(v))) for v in per_day.values())
    again = noise.run_sample_incidents(spark, medium_dir, seed=11).collect()
    other = noise.run_sample_incidents(spark, medium_dir, seed=12).collect()
    assert sorted(inc) == sorted(again)
    assert sorted(inc) != sorted(other)


def test_drop_share_and_repeatability(spark, medium_dir):
    trace = load_table(spark, medium_dir, "positions")
    n = trace.count()
    kept = pt.drop_observations(trace, 0.05, seed=3)
    share = 1 - kept.count() / n
    assert abs(share - 0.05) <= 0.002 + 3 * math.sqrt(0.0475 / n)
    assert kept.exceptAll(pt.drop_observations(trace, 0.05, seed=3)).count() == 0
    before = trace.groupBy("id", "time").count().withColumnRenamed("count", "n")
    after = kept.groupBy("id", "time").count().withColumnRenamed("count", "k")
    split_repeats = before.join(after, ["id", "time"]).filter(F.col("k") != F.col("n"))
    assert split_repeats.count() == 0


def test_stall_repeats_the_first_record_and_delays_later_ones(spark):
    lane = "A_1toB_1_0"
    rows = [(t, "v", float(t), 0.0, 90, "Car1", lane) for t in (99, 101, 102)]
    trace = spark.createDataFrame(rows, TRACE_SCHEMA)
    incidents = spark.createDataFrame([(0, 0, 100, 104, "B_1")],
                                      "day int, idx int, accident_start_time int, accident_end_time int, "
                                      "to_node string")
    out = sorted((r.time, r.x) for r in pt.stall_vehicles(trace, incidents).collect())
    assert [t for t, _ in out] == [99, 101, 102, 103, 104, 105]
    assert {x for t, x in out if 101 <= t <= 104} == {101.0}
    assert dict(out)[105] == 102.0


def test_whole_noise_job_outputs_coordinates_in_degrees(spark, small_dir):
    out = noise.run_add_trace_noise(spark, small_dir)
    assert out.columns == ["time", "id", "x", "y", "angle", "type", "lane"]
    bounds = out.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    assert 40 < bounds[0] <= bounds[1] < 41 and -75 < bounds[2] <= bounds[3] < -73


def test_noisy_panel_is_gap_free_and_consistent(spark, small_dir):
    out = noise.run_noisy_edge_features(spark, small_dir)
    edges = out.select("edge").distinct().count()
    span = out.agg(F.max("interval_id") - F.min("interval_id") + 1).first()[0]
    assert out.count() == edges * span
    bad = out.filter(F.abs(F.col("t_0_density") - F.col("tot_vehicle_count") / F.col("edge_area")) > 1e-12)
    assert bad.count() == 0


def test_noisy_vehicle_speeds_are_in_degree_units(spark, small_dir):
    noisy = noise.run_noisy_vehicle_features(spark, small_dir)
    clean = load_table(spark, small_dir, "positions")
    assert noisy.count() > 0
    # A car at tens of metres per second moves well under a thousandth of a degree per second.
    assert noisy.agg(F.percentile_approx("maxSpeed", 0.5)).first()[0] < clean.agg(F.max("speed")).first()[0]


def test_impact_equals_a_count_row_by_row(spark, medium_dir):
    trace = load_table(spark, medium_dir, "positions")
    found = noise.run_incident_impact(spark, medium_dir, seed=4).collect()
    incidents = noise.run_sample_incidents(spark, medium_dir, seed=4).collect()
    assert sorted(r[:5] for r in found) == sorted(map(tuple, incidents))
    into = re.compile(r"^[^_:]+_[0-9]+to([^_:]+_[0-9]+)_[0-9]+$")
    rows = [(r.id, r.time, m[1] if (m := into.match(r.lane or "")) else None) for r in trace.select("id", "time", "lane").collect()]
    first = {}
    for id_, t, node in rows:
        for i in incidents:
            if node == i.to_node and t // 86400 == i.day and i.accident_start_time <= t % 86400 <= i.accident_end_time:
                end = i.day * 86400 + i.accident_end_time
                first[id_] = min(first.get(id_, (t, i.idx, end)), (t, i.idx, end))
    seen = set()
    for id_, t, node in rows:
        t0, _, end = first.get(id_, (math.inf, 0, 0))
        seen |= {(id_, s, node) for s in (range(t, end + 1) if t == t0 else [t + end - t0 if t > t0 else t])}
    days = {t // 86400 for _, t, _ in rows}
    for r in found:
        near = [t for _, t, node in seen if node == r.to_node and r.accident_start_time <= t % 86400 <= r.accident_end_time]
        free = days - {i.day for i in incidents if i.to_node == r.to_node}
        assert r.vehicle_seconds == sum(t // 86400 == r.day for t in near) and r.free_days == len(free)
        assert r.baseline == sum(t // 86400 in free for t in near) / len(free)
        assert r.extra == r.vehicle_seconds - r.baseline
    assert any(r.vehicle_seconds for r in found)
