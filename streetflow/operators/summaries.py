"""Summaries and distributions of the panel and the vehicle features."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetflow.functions.lanes import avenue_of, edge_of_lane, street_of

MEASURES = ["t_0_density", "delta_1", "delta_2", "delta_3", "tot_vehicle_count"]
AVERAGE_NAMES = {"t_0_density": "avg_density", "delta_1": "avg_delta_1", "delta_2": "avg_delta_2",
                 "delta_3": "avg_delta_3", "tot_vehicle_count": "avg_tot_vehicle_count"}


def _averages(panel: DataFrame, key: str) -> DataFrame:
    return panel.groupBy(key).agg(*[F.avg(c).alias(n) for c, n in AVERAGE_NAMES.items()])


def edge_averages(panel: DataFrame) -> DataFrame:
    """Mean of each measure per edge; NULL deltas are left out."""
    return _averages(panel, "edge")


def interval_averages(panel: DataFrame) -> DataFrame:
    """Mean of each measure per interval over all edges."""
    return _averages(panel, "interval_id")


def avenue_series(panel: DataFrame) -> DataFrame:
    """Per avenue and interval: vehicles and their total over lane area."""
    on = avenue_of(F.col("from")) == avenue_of(F.col("to"))
    return (panel.filter(on).groupBy(avenue_of(F.col("from")).alias("avenue"), "interval_id")
            .agg(F.sum("tot_vehicle_count").cast("long").alias("vehicles"),
                 (F.sum("tot_vehicle_count") / F.sum("edge_area")).alias("density")))


def street_series(panel: DataFrame) -> DataFrame:
    """Per street and interval: vehicles and their total over lane area."""
    on = street_of(F.col("from")) == street_of(F.col("to"))
    return (panel.filter(on).groupBy(street_of(F.col("from")).alias("street"), "interval_id")
            .agg(F.sum("tot_vehicle_count").cast("long").alias("vehicles"),
                 (F.sum("tot_vehicle_count") / F.sum("edge_area")).alias("density")))


def _bins(n: int, spark) -> DataFrame:
    return spark.range(0, n).select(F.col("id").cast("int").alias("bin"))


def histogram(df: DataFrame, cols, bins: int = 50, name: str = "measure",
              drop_rows_with_nulls: bool = True) -> DataFrame:
    """Equal-width bin counts from each column's min to max, every bin present.

    The maximum falls in the last bin; a constant column puts every value in
    bin 0.  The per-column range is one aggregate row, broadcast back.
    """
    spark = df.sparkSession
    data = df.select(*cols)
    if drop_rows_with_nulls:
        data = data.dropna()
    long = data.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], list(cols), name, "value").filter(F.col("value").isNotNull())
    ranges = long.groupBy(name).agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), 0).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo")) / width), F.lit(bins - 1))).cast("int")
    # One range row per measured column and one row per bin: bounded by the call.
    counts = (long.join(F.broadcast(ranges), name).withColumn("bin", b)
              .groupBy(name, "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = ranges.crossJoin(F.broadcast(_bins(bins, spark)))
    return (grid.join(counts, [name, "bin"], "left")
            .select(name, "bin", (F.col("lo") + F.col("bin") * width).alias("bin_lo"),
                    (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_hi"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def log_histogram(df: DataFrame, col: str, lo: float = 0.001, hi: float = 1.0,
                  edges: int = 50) -> DataFrame:
    """Counts in ``edges - 1`` log-spaced bins from ``lo`` to ``hi``.

    Bin b covers [e_b, e_(b+1)); ``hi`` itself falls in the last bin; values
    outside the range or NULL are ignored.
    """
    spark = df.sparkSession
    n = edges - 1
    a, z = math.log10(lo), math.log10(hi)
    v = F.col(col)
    b = F.least(F.floor((F.log10(v) - a) / (z - a) * n), F.lit(n - 1)).cast("int")
    counts = (df.select(v).filter(v.isNotNull() & (v >= lo) & (v <= hi))
              .withColumn("bin", b).groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    grid = _bins(n, spark).withColumns({
        "bin_lo": F.pow(F.lit(10.0), a + F.col("bin") * (z - a) / n),
        "bin_hi": F.pow(F.lit(10.0), a + (F.col("bin") + 1) * (z - a) / n)})
    return (grid.join(counts, "bin", "left")
            .select("bin", "bin_lo", "bin_hi", F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def class_histogram(features: DataFrame, cols, keep_fraction_col: str = "_keep",
                    bins: int = 10, class_col: str = "type") -> DataFrame:
    """Per feature, class and shared bin: counts of the rows kept for display.

    Bins span each feature's range over all rows; ``keep_fraction_col`` marks
    the rows that are counted.
    """
    spark = features.sparkSession
    long = features.select(class_col, keep_fraction_col,
                           *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [class_col, keep_fraction_col], list(cols), "feature", "value").filter(F.col("value").isNotNull())
    ranges = long.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), 0).otherwise(
        F.least(F.floor((F.col("value") - F.col("lo")) / width), F.lit(bins - 1))).cast("int")
    # One range row per feature, one row per class and bin: bounded by the call.
    counts = (long.filter(F.col(keep_fraction_col)).join(F.broadcast(ranges), "feature")
              .withColumn("bin", b)
              .groupBy("feature", F.col(class_col).alias("class"), "bin")
              .agg(F.count(F.lit(1)).alias("count")))
    classes = features.select(F.col(class_col).alias("class")).distinct()
    grid = ranges.crossJoin(F.broadcast(classes)).crossJoin(F.broadcast(_bins(bins, spark)))
    return (grid.join(counts, ["feature", "class", "bin"], "left")
            .select("feature", "class", "bin", (F.col("lo") + F.col("bin") * width).alias("bin_lo"),
                    (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_hi"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def lane_hour_profile(wide_counts: DataFrame, lane_col: str = "lane") -> DataFrame:
    """From lane x hour counts (one column per hour ``h0``..``h23``): hourly
    mean over non-junction lanes, hourly totals and per-lane totals."""
    hours = [c for c in wide_counts.columns if c != lane_col]
    long = (wide_counts.unpivot(lane_col, hours, "_h", "value")
            .withColumn("hour", F.regexp_extract("_h", r"([0-9]+)$", 1).cast("int"))
            .withColumn("value", F.col("value").cast("double")))
    junction = F.col(lane_col).startswith(":")
    hour_mean = (long.filter(~junction).groupBy("hour").agg(F.avg("value").alias("value"))
                 .select(F.lit("hour_mean").alias("grain"), F.lit(None).cast("string").alias("lane"),
                         "hour", "value"))
    hour_total = (long.groupBy("hour").agg(F.sum("value").alias("value"))
                  .select(F.lit("hour_total").alias("grain"), F.lit(None).cast("string").alias("lane"),
                          "hour", "value"))
    lane_total = (long.groupBy(lane_col).agg(F.sum("value").alias("value"))
                  .select(F.lit("lane_total").alias("grain"), F.col(lane_col).alias("lane"),
                          F.lit(None).cast("int").alias("hour"), "value"))
    return hour_mean.unionByName(hour_total).unionByName(lane_total)


def approx_vehicles_per_edge_hour(trace: DataFrame, known: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct vehicles per known edge, day and hour (HyperLogLog++)."""
    obs = (trace.select("id", "time", edge_of_lane(F.col("lane")).alias("edge"))
           .join(known, "edge", "left_semi"))
    return (obs.groupBy("edge", F.floor(F.col("time") / 86400).cast("int").alias("day"),
                        F.floor(F.pmod(F.col("time"), F.lit(86400)) / 3600).cast("int").alias("hour"))
            .agg(F.approx_count_distinct("id", rsd).cast("long").alias("vehicles")))


def approx_speed_quantiles(trace: DataFrame, known: DataFrame, accuracy: int = 10000,
                           quantiles=((0.5, "p50"), (0.9, "p90"))) -> DataFrame:
    """Exact count and approximate quantiles of reported speed per edge.

    A sketch gives a candidate per quantile; a second aggregate counts the
    values at or below it and finds the next smaller value.  With many tied
    speeds the candidate's rank can overshoot, so the value whose rank is
    nearer q*n is kept.  Both passes are partial aggregates, so a hot edge
    never lands in one task.
    """
    obs = (trace.select("speed", edge_of_lane(F.col("lane")).alias("edge"))
           .filter(F.col("speed").isNotNull()).join(known, "edge", "left_semi"))
    sketch = F.percentile_approx("speed", [q for q, _ in quantiles], accuracy)
    cand = (obs.groupBy("edge").agg(F.count(F.lit(1)).alias("n"), sketch.alias("_q"))
            .select("edge", "n", *[F.col("_q")[i].alias(f"_c_{name}")
                                   for i, (_, name) in enumerate(quantiles)]))
    aggs = []
    for _, name in quantiles:
        c = F.col(f"_c_{name}")
        aggs += [F.count_if(F.col("speed") <= c).alias(f"_le_{name}"),
                 F.count_if(F.col("speed") < c).alias(f"_lt_{name}"),
                 F.max(F.when(F.col("speed") < c, F.col("speed"))).alias(f"_below_{name}")]
    # One candidate row per known edge: bounded by the checked network size.
    ranks = obs.join(F.broadcast(cand), "edge").groupBy("edge", "n", *[f"_c_{n}" for _, n in quantiles]).agg(*aggs)
    chosen = []
    for q, name in quantiles:
        target = F.col("n") * q
        keep = (F.col(f"_below_{name}").isNull()
                | (F.abs(F.col(f"_le_{name}") - target) <= F.abs(F.col(f"_lt_{name}") - target)))
        chosen.append(F.when(keep, F.col(f"_c_{name}")).otherwise(F.col(f"_below_{name}")).alias(name))
    return ranks.select("edge", "n", *chosen)
