"""Trace perturbation: seeded incidents that stall vehicles, observation loss
and projection to latitude and longitude.

Randomness is a hash of (seed, purpose, key), so a rerun or a retried task
draws the same incidents and drops the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetflow.functions import draws
from streetflow.functions.clock import SECONDS_PER_DAY, day_of, second_of_day
from streetflow.functions.geo import project_to_gps
from streetflow.functions.lanes import is_junction_lane, lane_to_node
from streetflow.functions.sizing import broadcast_if_small
from streetflow.operators.network import interior_nodes
from streetflow.session import work_dir

# Peak windows (seconds of the day) used for incidents: even-numbered
# incidents fall in the morning peak, odd ones in the afternoon peak.
MORNING_PEAK = (25200, 36000)
AFTERNOON_PEAK = (50400, 68400)

NOISY_COLUMNS = ["time", "id", "x", "y", "angle", "type", "lane"]


def sample_incidents(trace: DataFrame, nodes: DataFrame, seed: int, min_count: int = 2,
                     max_count: int = 5, min_length: int = 180, max_length: int = 539,
                     morning=MORNING_PEAK, afternoon=AFTERNOON_PEAK) -> DataFrame:
    """Between ``min_count`` and ``max_count`` incidents per day of the trace.

    Each lasts ``min_length``–``max_length`` seconds at a random interior
    node, wholly inside the morning (even index) or afternoon (odd) peak.
    """
    days = trace.select(day_of(F.col("time")).alias("day")).distinct()
    count = draws.integer_between(seed, "incident_count", min_count, max_count, F.col("day"))
    per_day = days.withColumn("idx", F.explode(F.sequence(F.lit(0), count - 1)))
    length = draws.integer_between(seed, "incident_length", min_length, max_length,
                                   F.col("day"), F.col("idx"))
    lo = F.when(F.col("idx") % 2 == 0, morning[0]).otherwise(afternoon[0])
    hi = F.when(F.col("idx") % 2 == 0, morning[1]).otherwise(afternoon[1])
    start_u = draws.uniform(seed, "incident_start", F.col("day"), F.col("idx"))
    start = (F.floor(start_u * (hi - F.col("_len") - lo + 1)) + lo).cast("int")
    candidates = interior_nodes(nodes).select("id", "vertex_id")
    ranked = candidates.withColumn("_pick", (F.row_number().over(Window.orderBy("vertex_id")) - 1))
    n_candidates = ranked.count()
    pick = F.floor(draws.uniform(seed, "incident_node", F.col("day"), F.col("idx"))
                   * n_candidates).cast("int")
    return (per_day.withColumn("_len", length)
            .withColumn("accident_start_time", start)
            .withColumn("accident_end_time", F.col("accident_start_time") + F.col("_len"))
            .withColumn("_pick", pick)
            .join(broadcast_if_small(ranked.select("_pick", F.col("id").alias("to_node"))), "_pick")
            .select("day", F.col("idx").cast("int").alias("idx"), "accident_start_time",
                    "accident_end_time", "to_node"))


def _affecting_rows(trace: DataFrame, incidents: DataFrame, *also: str) -> DataFrame:
    """Trace rows heading into an incident's node on its day while it lasts."""
    inc = broadcast_if_small(incidents.select("day", "to_node", "accident_start_time",
                                              "accident_end_time", *also))
    rows = (trace.filter(F.col("lane").isNotNull() & ~is_junction_lane(F.col("lane")))
            .withColumn("day", day_of(F.col("time")))
            .withColumn("to_node", lane_to_node(F.col("lane")))
            .withColumn("_sod", second_of_day(F.col("time"))))
    return (rows.join(inc, ["day", "to_node"])
            .filter(F.col("_sod").between(F.col("accident_start_time"), F.col("accident_end_time"))))


def affected_vehicles(trace: DataFrame, incidents: DataFrame) -> DataFrame:
    """Distinct (day, vehicle) heading into an incident node while it lasts.

    The incident table is broadcast, so this is an equi-join on (day, node)
    with a range condition and never shuffles the trace before aggregating.
    """
    return (_affecting_rows(trace, incidents)
            .groupBy("day", "id")
            .agg(F.min(F.struct("time", "to_node")).alias("_m"))
            .select("day", "id", F.col("_m.to_node").alias("to_node")))


def incident_entries(trace: DataFrame, incidents: DataFrame) -> DataFrame:
    """First record of each affected vehicle on a blocked approach, and its wait."""
    rows = _affecting_rows(trace, incidents).withColumn(
        "_end", F.col("day").cast("long") * SECONDS_PER_DAY + F.col("accident_end_time"))
    first = rows.groupBy("day", "id").agg(F.min(F.struct("time", "lane", "_end")).alias("_m"))
    return first.select("day", "id", F.col("_m.time").alias("entry_time"),
                        F.col("_m.lane").alias("entry_lane"),
                        F.greatest(F.col("_m._end") - F.col("_m.time"), F.lit(0).cast("long"))
                        .alias("wait"))


def stall_plan(trace: DataFrame, incidents: DataFrame) -> DataFrame:
    """Per affected vehicle: its earliest incident (S, E), first time t0 >= S and r.

    Only the affected vehicles' rows are aggregated, so the result has one row
    per affected vehicle.
    """
    abs_start = F.col("day").cast("long") * SECONDS_PER_DAY + F.col("accident_start_time")
    abs_end = F.col("day").cast("long") * SECONDS_PER_DAY + F.col("accident_end_time")
    hits = (_affecting_rows(trace, incidents)
            .groupBy("id").agg(F.min(F.struct(abs_start.alias("S"), abs_end.alias("E"))).alias("_i"))
            .select("id", F.col("_i.S").alias("S"), F.col("_i.E").alias("E")))
    rows = trace.select("id", "time").join(broadcast_if_small(hits), "id")
    return (rows.groupBy("id", "S", "E")
            .agg(F.min(F.when(F.col("time") >= F.col("S"), F.col("time"))).alias("t0"))
            .filter(F.col("t0").isNotNull())
            .withColumn("r", F.col("E") - F.col("t0"))
            .filter(F.col("r") >= 0))


def stall_vehicles(trace: DataFrame, incidents: DataFrame) -> DataFrame:
    """Freeze each affected vehicle from its first record at or after the
    incident start until the end, and delay its later records by the wait.

    Records before t0 stay; the record(s) at t0 repeat at t0..t0+r; later
    records move by +r.  Other vehicles pass unchanged.
    """
    return delay_vehicles(trace, stall_plan(trace, incidents).select("id", "t0", "r"))


def delay_vehicles(trace: DataFrame, plan: DataFrame) -> DataFrame:
    """Hold each vehicle of ``plan`` (id, t0, r) at its place of second t0 for r seconds."""
    work_dir(trace.sparkSession)
    # One row per held vehicle, written so that the size check and the join read it once.
    joined = trace.join(broadcast_if_small(plan.checkpoint()), "id", "left")
    shift = (F.when(F.col("t0").isNull() | (F.col("time") < F.col("t0")), F.array(F.lit(0).cast("long")))
             .when(F.col("time") == F.col("t0"), F.sequence(F.lit(0).cast("long"), F.col("r")))
             .otherwise(F.array(F.col("r"))))
    return (joined.withColumn("_shift", F.explode(shift))
            .withColumn("time", F.col("time") + F.col("_shift"))
            .drop("t0", "r", "_shift"))


def incident_impact(trace: DataFrame, incidents: DataFrame, bin_seconds: int = 600) -> DataFrame:
    """Vehicle-seconds on each incident's approach roads while it lasts, beside days without an incident there.

    A vehicle waits from its first second on a blocked approach until the
    incident ends; of several incidents only the first it enters holds it.  Rows
    meet incidents in bins of the day, so only rows near an incident's hours are
    compared with it.  ``free_days`` have no incident at the same node; without
    any, ``baseline`` and ``extra`` are null.
    """
    incidents = incidents.checkpoint()
    begin = F.col("day").cast("long") * SECONDS_PER_DAY
    entries = (_affecting_rows(trace, incidents, "idx").groupBy("id")
               .agg(F.min(F.struct("time", "idx", (begin + F.col("accident_end_time")).alias("end"))).alias("e")))
    held = delay_vehicles(trace.select("time", "id", "lane"),
                          entries.select("id", F.col("e.time").alias("t0"), (F.col("e.end") - F.col("e.time")).alias("r")))
    of_day = lambda column: F.floor(column / bin_seconds)
    bins = F.explode(F.sequence(of_day(F.col("accident_start_time")), of_day(F.col("accident_end_time"))))
    sought = incidents.select("day", "idx", "to_node", "accident_start_time", "accident_end_time", bins.alias("bin"))
    approach = (held.filter(F.col("lane").isNotNull() & ~is_junction_lane(F.col("lane")))
                .select("id", "time", lane_to_node(F.col("lane")).alias("to_node"), day_of(F.col("time")).alias("row_day"),
                        second_of_day(F.col("time")).alias("second"))
                .withColumn("bin", of_day(F.col("second"))))
    seconds = (approach.join(broadcast_if_small(sought), ["to_node", "bin"])
               .filter(F.col("second").between(F.col("accident_start_time"), F.col("accident_end_time")))
               .select("to_node", "day", "idx", "row_day", "id", "time").distinct()
               .groupBy("to_node", "day", "idx", "row_day").agg(F.count("*").alias("n")))
    days = trace.select(day_of(F.col("time")).alias("row_day")).distinct().checkpoint()
    taken = incidents.select("to_node", F.col("day").alias("row_day")).distinct()
    free = days.count() - F.coalesce(F.col("taken"), F.lit(0))
    there = taken.join(days, "row_day").groupBy("to_node").agg(F.count("*").alias("taken"))
    usual = (seconds.join(days, "row_day").join(taken, ["to_node", "row_day"], "left_anti")
             .groupBy("day", "idx").agg(F.sum("n").alias("usual")))
    own = seconds.filter("row_day = day").select("day", "idx", F.col("n").alias("vehicle_seconds"))
    return (incidents.join(own, ["day", "idx"], "left").join(usual, ["day", "idx"], "left").join(there, "to_node", "left")
            .withColumn("vehicle_seconds", F.coalesce("vehicle_seconds", F.lit(0).cast("long")))
            .withColumn("free_days", free.cast("long"))
            .withColumn("baseline", F.when(F.col("free_days") > 0, F.coalesce("usual", F.lit(0)) / F.col("free_days")))
            .select("day", "idx", "accident_start_time", "accident_end_time", "to_node", "vehicle_seconds", "free_days",
                    "baseline", (F.col("vehicle_seconds") - F.col("baseline")).alias("extra")))


def drop_observations(trace: DataFrame, fraction: float = 0.05, seed: int = 0) -> DataFrame:
    """Bernoulli loss of ``fraction`` of rows, decided by (seed, id, time).

    Exact repeats of a row share its fate, and the same seed drops the same rows.
    """
    u = draws.uniform(seed, "drop_observation", F.col("id"), F.col("time"))
    return trace.filter(u >= fraction)


def to_gps(trace: DataFrame) -> DataFrame:
    """Replace x and y by latitude and longitude (x holds latitude)."""
    lat, lon = project_to_gps(F.col("x"), F.col("y"))
    return trace.withColumns({"x": lat, "y": lon})


def add_noise(trace: DataFrame, nodes: DataFrame, seed: int, fraction: float = 0.05) -> DataFrame:
    """The whole noise job: incidents stall vehicles, rows are lost, and
    positions become latitude and longitude.  Speed, pos and slope are removed."""
    incidents = sample_incidents(trace, nodes, seed).cache()
    stalled = stall_vehicles(trace.select(*NOISY_COLUMNS), incidents)
    return to_gps(drop_observations(stalled, fraction, seed)).select(*NOISY_COLUMNS)
