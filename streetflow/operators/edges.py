"""Per-edge time series: occupancy, gap-free panels, interval densities,
calendar fields and density changes.

The trace is reduced to (edge, interval) counts before anything is joined, so
the gap-filling spine has one row per edge and interval rather than per second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetflow.functions.clock import INTERVAL_SECONDS, SECONDS_PER_DAY, daily_cycle, day_of, interval_calendar, interval_of
from streetflow.functions.lanes import edge_of_lane
from streetflow.functions.sizing import broadcast_if_small
from streetflow.operators.network import edge_flags, edge_geometry

# Length in metres of each vehicle type; other types count as zero.
VEHICLE_LENGTHS = {"Car1": 4, "Car2": 5, "Car3": 7, "Bus": 15}

TYPE_COUNT_COLUMNS = {"Car1": "tot_car1_count", "Car2": "tot_car2_count",
                      "Car3": "tot_car3_count", "Bus": "tot_bus_count"}


def with_edge(trace: DataFrame) -> DataFrame:
    """Add ``edge``: the lane without its final ``_<digits>``."""
    return trace.withColumn("edge", edge_of_lane(F.col("lane")))


def _weighted_total(counts: dict, lengths: dict) -> F.Column:
    total = F.lit(0).cast("long")
    for vtype, column in counts.items():
        total = total + F.col(column) * lengths.get(vtype, 0)
    return total.cast("long")


def _observations_on_known_edges(trace: DataFrame, geometry: DataFrame) -> DataFrame:
    known = broadcast_if_small(geometry.select(F.col("edge_id").alias("edge")))
    return (with_edge(trace.select("time", "id", "type", "lane"))
            .filter(F.col("edge").isNotNull())
            .join(known, "edge", "left_semi"))


def edge_occupancy(trace: DataFrame, edges: DataFrame, nodes: DataFrame,
                   lengths: dict = VEHICLE_LENGTHS) -> DataFrame:
    """Distinct vehicles of each type per known edge and second.

    ``num_vehicles`` weights each type by its length; other types add nothing
    but still make the (edge, time) row exist.
    """
    obs = _observations_on_known_edges(trace, edge_geometry(edges, nodes))
    distinct = obs.select("edge", "time", "type", "id").distinct()
    names = {"Car1": "car1", "Car2": "car2", "Car3": "car3", "Bus": "bus"}
    counts = distinct.groupBy("edge", "time").agg(
        *[F.count_if(F.col("type") == t).alias(c) for t, c in names.items()])
    return counts.withColumn("num_vehicles", _weighted_total(names, lengths))


def occupancy_spans(occupancy: DataFrame, geometry: DataFrame, first: int, last: int) -> DataFrame:
    """Every known edge from ``first`` to ``last`` as spans of unchanged occupancy, with density; empty ones too.

    A second's vehicles enter at it and leave after it; what stays the same
    cancels out.  Each day is counted on its own, so no edge's history has to
    fit in a task, and spans end at midnight.
    """
    time, n = F.col("time").cast("long"), F.col("num_vehicles")
    both = F.array(F.struct(time.alias("time"), n.alias("change")), F.struct((time + 1).alias("time"), (-n).alias("change")))
    moves = (occupancy.filter((n > 0) & F.col("time").between(first, last))
             .select("edge", day_of(time).alias("day"), F.inline(both)).filter(day_of(F.col("time")) == F.col("day")))
    days = occupancy.sparkSession.range(first // SECONDS_PER_DAY, last // SECONDS_PER_DAY + 1)
    start = F.greatest(F.col("day").cast("long") * SECONDS_PER_DAY, F.lit(first))
    starts = (days.select(F.col("id").cast("int").alias("day")).crossJoin(broadcast_if_small(geometry.select(F.col("edge_id").alias("edge"))))
              .select("edge", "day", start.alias("time"), F.lit(0).cast("long").alias("change")))
    changes = (moves.unionByName(starts).groupBy("edge", "day", "time").agg(F.sum("change").alias("change"))
               .filter((F.col("change") != 0) | (F.col("time") == start)))
    along = Window.partitionBy("edge", "day").orderBy("time")
    end = F.least((F.col("day").cast("long") + 1) * SECONDS_PER_DAY, F.lit(last + 1))
    return (changes.select("edge", F.col("time").alias("first_second"),
                           (F.coalesce(F.lead("time").over(along), end) - 1).alias("last_second"),
                           F.sum("change").over(along).alias("num_vehicles"))
            .filter("first_second <= last_second")
            .join(broadcast_if_small(geometry.select(F.col("edge_id").alias("edge"), "edge_area")), "edge")
            .select("edge", "first_second", "last_second", "num_vehicles", (F.col("num_vehicles") / F.col("edge_area")).alias("density")))


def fill_edge_gaps(occupancy: DataFrame, geometry: DataFrame, first: int, last: int) -> DataFrame:
    """Every known edge at every second ``first..last``, zero-filled, with density."""
    return occupancy_spans(occupancy, geometry, first, last).select(
        "edge", F.explode(F.sequence("first_second", "last_second")).alias("time"), "num_vehicles", "density")


def interval_counts(trace: DataFrame, geometry: DataFrame, delta: int = INTERVAL_SECONDS,
                    lengths: dict = VEHICLE_LENGTHS) -> DataFrame:
    """Per known edge and interval: distinct (id, time) of each type, and total.

    A vehicle's seconds on an edge in one minute are the bits of one number, so
    repeated observations count once, and each task that reads the trace has
    merged a vehicle's observations by minute before anything is shuffled.
    """
    second = F.pmod(F.col("time"), F.lit(60)).cast("int")
    minutes = (_observations_on_known_edges(trace, geometry)
               .groupBy("edge", interval_of(F.col("time"), delta).alias("interval_id"), "type", "id",
                        interval_of(F.col("time"), 60).alias("minute"))
               .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), second)).alias("seconds")))
    counts = minutes.groupBy("edge", "interval_id").agg(
        *[F.sum(F.when(F.col("type") == t, F.bit_count("seconds")).otherwise(0)).alias(c)
          for t, c in TYPE_COUNT_COLUMNS.items()])
    return counts.withColumn("tot_vehicle_count", _weighted_total(TYPE_COUNT_COLUMNS, lengths))


def interval_spine(geometry: DataFrame, first: int, last: int,
                   partitions: int | None = None) -> DataFrame:
    """Known edges x intervals ``first..last`` with the edge attributes."""
    spark = geometry.sparkSession
    parts = partitions or spark.sparkContext.defaultParallelism
    intervals = (spark.range(first, last + 1, numPartitions=max(1, parts))
                 .withColumnRenamed("id", "interval_id"))
    return intervals.crossJoin(broadcast_if_small(geometry.withColumnRenamed("edge_id", "edge")))


def assemble_panel(counts: DataFrame, spine: DataFrame, partitions: int | None = None) -> DataFrame:
    """Zero-fill the counts onto the spine and add density.

    Both sides are hash partitioned by edge, so the join and the later
    per-edge lag window need no further exchange.
    """
    spark = spine.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    left = spine.repartition(parts, "edge")
    right = counts.repartition(parts, "edge")
    zero = F.lit(0).cast("long")
    cols = list(TYPE_COUNT_COLUMNS.values()) + ["tot_vehicle_count"]
    panel = left.join(right, ["edge", "interval_id"], "left")
    return (panel.select("edge", "from", "to", "numLanes", "edge_length", "edge_area",
                         "interval_id", *[F.coalesce(F.col(c), zero).alias(c) for c in cols])
            .withColumn("t_0_density", F.col("tot_vehicle_count") / F.col("edge_area")))


def with_interval_calendar(panel: DataFrame, delta: int = INTERVAL_SECONDS) -> DataFrame:
    """Week, weekday, hour and minute of each interval's last second."""
    return panel.withColumns(interval_calendar(F.col("interval_id"), delta))


def density_deltas(panel: DataFrame, lags=(1, 2, 3), density: str = "t_0_density") -> DataFrame:
    """``delta_k`` = density minus the same edge's density k intervals earlier.

    The panel must be gap-free per edge, so a row lag equals an interval lag.
    """
    w = Window.partitionBy("edge").orderBy("interval_id")
    return panel.withColumns({f"delta_{k}": F.col(density) - F.lag(density, k).over(w)
                              for k in lags})


PANEL_COLUMNS = ["edge", "from", "to", "numLanes", "edge_length", "edge_area", "interval_id",
                 "tot_car1_count", "tot_car2_count", "tot_car3_count", "tot_bus_count",
                 "tot_vehicle_count", "t_0_density", "week", "day_of_week", "hour_of_day",
                 "minute_of_hour", "delta_1", "delta_2", "delta_3"]


def trace_interval_range(trace: DataFrame, delta: int = INTERVAL_SECONDS) -> tuple:
    """First and last interval of the whole trace (every row counts)."""
    row = trace.agg(F.min("time").alias("lo"), F.max("time").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None, None
    return row["lo"] // delta, row["hi"] // delta


def edge_features(trace: DataFrame, edges: DataFrame, nodes: DataFrame,
                  delta: int = INTERVAL_SECONDS, lengths: dict = VEHICLE_LENGTHS,
                  partitions: int | None = None) -> DataFrame:
    """Congestion panel of every known edge in every interval of the trace.

    Counts per type, the length-weighted total, density per unit of lane area,
    calendar fields of the interval's last second and density changes over
    the previous three intervals.
    """
    geometry = edge_geometry(edges, nodes)
    first, last = trace_interval_range(trace, delta)
    if first is None:
        first, last = 0, -1
    counts = interval_counts(trace, geometry, delta, lengths)
    panel = assemble_panel(counts, interval_spine(geometry, first, last), partitions)
    return density_deltas(with_interval_calendar(panel, delta)).select(*PANEL_COLUMNS)


def forecast_frame(panel: DataFrame, flags: DataFrame, max_label: float | None = None,
                   keep_unlabelled: bool = False) -> DataFrame:
    """Panel rows with road flags, cyclic time of day and next-interval label.

    ``label`` is the same edge's density at ``interval_id + 1``.  Rows with a
    NULL delta are dropped, and rows without a label unless
    ``keep_unlabelled``.
    """
    w = Window.partitionBy("edge").orderBy("interval_id")
    nxt = F.lead("interval_id", 1).over(w)
    label = F.when(nxt == F.col("interval_id") + 1, F.lead("t_0_density", 1).over(w))
    framed = (panel.withColumn("label", label)
              .join(broadcast_if_small(flags.withColumnRenamed("edge_id", "edge")), "edge")
              .withColumns(daily_cycle(F.col("hour_of_day"), F.col("minute_of_hour")))
              .dropna(subset=["delta_1", "delta_2", "delta_3"]))
    if not keep_unlabelled:
        framed = framed.dropna(subset=["label"])
    if max_label is not None:
        framed = framed.filter(F.col("label") < max_label)
    return framed.select("edge", "interval_id", "t_0_density", "delta_1", "delta_2", "delta_3",
                         "border_edge", "two_way_edge", "minute_of_day", "time_of_day_sin",
                         "week", "day_of_week", "hour_of_day", "minute_of_hour", "tot_vehicle_count",
                         "label")


def panel_flags(edges: DataFrame) -> DataFrame:
    """Road flags keyed by edge id, for joining to the panel."""
    return edge_flags(edges)
