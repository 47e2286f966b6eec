"""The trace joined with its roads, and its totals by day, hour, road type and vehicle type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetflow.functions.clock import day_of, hour_of
from streetflow.functions.geo import project_to_gps
from streetflow.functions.lanes import edge_of_lane
from streetflow.functions.sizing import ROWS_PER_TASK, broadcast_if_small, spread_by
from streetflow.operators.network import known_edges
from streetflow.operators.vehicles import one_row_per_second

DIMENSIONS = ["day", "hour", "road_type", "vehicle_type"]


def road_observations(trace: DataFrame, edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per vehicle and second on a known edge, with the road's type, lanes and speed limit.

    The trace is shuffled once, into parts that hold one share of one day's
    vehicles, so the result can be stored by day as it is.
    """
    day = day_of(F.col("time")).cast("int")
    largest = trace.groupBy(day).count().agg(F.max("count")).first()[0] or 0
    share = F.pmod(F.xxhash64("id"), F.lit(-(-largest // ROWS_PER_TASK) or 1))
    parted = trace.select(day.alias("day"), share.alias("share"), "id", "time", "lane", "x", "y", "type", "speed", "angle")
    rows = one_row_per_second(spread_by(parted, "day", "share"), ("type", "speed", "angle"), ("day", "share"))
    # A road type is <lanes>L<limit>.
    part = lambda i: F.regexp_extract("type", r"^(\d+)L(\d+)$", i).try_cast("int")
    roads = broadcast_if_small(known_edges(edges, nodes).select(
        F.col("id").alias("edge"), F.col("type").alias("road_type"), part(1).alias("lanes"), part(2).alias("speed_limit")))
    latitude, longitude = project_to_gps(F.col("x"), F.col("y"))
    return (rows.withColumn("edge", edge_of_lane(F.col("lane"))).join(roads, "edge")
            .select("id", "time", "day", latitude.alias("latitude"),
                    longitude.alias("longitude"), "angle", "speed", F.col("type").alias("vehicle_type"), "road_type",
                    "lanes", "speed_limit"))


def traffic_cube(observations: DataFrame) -> DataFrame:
    """Vehicles, vehicle-seconds and mean speed for every combination of the dimensions, subtotals included.

    A null dimension stands for all its values.  The seconds are added up per
    vehicle first, so the subtotals multiply vehicles, not seconds.
    """
    hour = hour_of(F.col("time")).cast("int")
    each = (observations.withColumn("hour", hour).groupBy(*DIMENSIONS, "id")
            .agg(F.count("*").alias("seconds"), F.sum("speed").alias("speeds")))
    return each.cube(*DIMENSIONS).agg(
        F.countDistinct("id").alias("vehicles"), F.sum("seconds").alias("vehicle_seconds"),
        (F.sum("speeds") / F.sum("seconds")).alias("mean_speed"))
