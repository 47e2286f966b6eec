"""Traffic jams: slow road segments that hang together in space and time.

Each segment's slow intervals in a row are one run.  Runs that touch on
neighbouring segments are linked, and linked runs form a jam.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetflow.functions.clock import INTERVAL_SECONDS, interval_of
from streetflow.functions.lanes import edge_of_lane
from streetflow.functions.sizing import broadcast_if_small
from streetflow.operators.network import known_edges
from streetflow.operators.vehicles import one_row_per_second
from streetflow.session import work_dir

# Metres per second: half of a car's top speed.
SLOW_SPEED = 5.6


def components(links: DataFrame) -> DataFrame:
    """(node, root): the least node that each node of ``links`` (a, b) is connected with.

    Every pass ties a node's larger neighbours, then its smaller ones, to the
    least of them, so the number of passes grows with the logarithm of a
    component's size and no task holds a component.
    """
    work_dir(links.sparkSession)
    tie = F.struct(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    ties = links.select(tie.alias("t")).select("t.*").where("node != root").distinct().checkpoint()
    while True:
        both = ties.unionByName(ties.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).withColumn("least", F.least("node", "least"))
        large = (both.where("root > node").join(least, "node")
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        after = (small.where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
                 .unionByName(least.select("node", F.col("least").alias("root"))).distinct().checkpoint())
        if after.count() == ties.count() and after.join(ties, ["node", "root"], "left_anti").isEmpty():
            break
        ties = after
    return ties.unionByName(ties.select(F.col("root").alias("node"), "root").distinct())


def slow_runs(trace: DataFrame, edges: DataFrame, nodes: DataFrame, slow: float = SLOW_SPEED,
              delta: int = INTERVAL_SECONDS) -> DataFrame:
    """Unbroken runs of slow intervals on each known edge; buses don't count."""
    rows = one_row_per_second(trace.select("id", "time", "lane", "x", "y", "type", "speed"), ("type", "speed"))
    known = broadcast_if_small(known_edges(edges, nodes).select(F.col("id").alias("edge"), "from", "to"))
    cells = (rows.where("type != 'Bus'")
             .groupBy(edge_of_lane(F.col("lane")).alias("edge"), interval_of(F.col("time"), delta).cast("long").alias("interval"))
             .agg(F.round(F.avg("speed"), 6).alias("speed"), F.count("*").alias("seconds"))
             .where(F.col("speed") < slow).join(known, "edge"))
    in_time = Window.partitionBy("edge").orderBy("interval")
    return (cells.withColumn("run", F.col("interval") - F.row_number().over(in_time))
            .groupBy("edge", "from", "to", "run")
            .agg(F.min("interval").alias("first"), F.max("interval").alias("last"), F.count("*").alias("cells"),
                 F.sum("seconds").alias("seconds")))


def congestion_jams(trace: DataFrame, edges: DataFrame, nodes: DataFrame, slow: float = SLOW_SPEED,
                    delta: int = INTERVAL_SECONDS) -> DataFrame:
    """One row per jam: where and when it began, its last interval, edges, slow cells and vehicle-seconds.

    Runs touch if one edge begins where the other ends and their intervals are
    at most one apart.
    """
    work_dir(trace.sparkSession)
    runs = (slow_runs(trace, edges, nodes, slow, delta)
            .withColumn("node", F.struct(F.col("first").alias("interval"), "edge")).checkpoint())
    # Runs meet at an intersection in an interval, the following one included.
    when = F.explode(F.sequence("first", F.col("last") + 1)).alias("interval")
    ends = runs.select(F.col("to").alias("place"), when, F.col("node").alias("a"))
    begins = runs.select(F.col("from").alias("place"), when, F.col("node").alias("b"))
    jams = components(ends.join(begins, ["place", "interval"]).select("a", "b").distinct())
    return (runs.join(jams, "node", "left").groupBy(F.coalesce("root", "node").alias("root"))
            .agg(F.max("last").alias("end_interval"), F.countDistinct("edge").alias("edges"),
                 F.sum("cells").alias("cells"), F.sum("seconds").alias("vehicle_seconds"))
            .select(F.col("root.interval").alias("start_interval"), F.col("root.edge").alias("start_edge"),
                    "end_interval", "edges", "cells", "vehicle_seconds"))
