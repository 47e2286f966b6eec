"""Roadside traffic counts: cleaning, newest-file selection, arrival rates,
smoothed rate profiles and expected demand at source intersections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetflow.functions.sizing import broadcast_if_small
from streetflow.schemas import COUNT_COLUMNS

INTEGER_TEXT = r"^[0-9]+$"
SIGNED_INTEGER_TEXT = r"^[+-]?[0-9]+$"


def trim_all(df: DataFrame) -> DataFrame:
    """Trim leading and trailing spaces from every string column."""
    return df.select(*[F.trim(F.col(c)).alias(c) if t == "string" else F.col(c)
                       for c, t in df.dtypes])


def _known_stations(counts: DataFrame, stations: DataFrame) -> DataFrame:
    known = broadcast_if_small(stations.select("rc_station").distinct())
    return counts.join(known, "rc_station", "left_semi")


def clean_counts(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Trimmed rows of known stations, nine count columns, duplicates removed."""
    return _known_stations(trim_all(raw).select(*COUNT_COLUMNS), stations).distinct()


def with_file_year(counts: DataFrame) -> DataFrame:
    """Add ``file_year``: the number in the name of the row's yearly file."""
    return counts.withColumn(
        "file_year", F.regexp_extract("source_file", r"([0-9]+)", 1).try_cast("int"))


def latest_counts(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """For each station, the distinct rows of the newest yearly file holding it."""
    rows = with_file_year(_known_stations(trim_all(raw), stations))
    newest = rows.groupBy("rc_station").agg(F.max("file_year").alias("_newest"))
    return (rows.join(newest, "rc_station")
            .filter(F.col("file_year") == F.col("_newest"))
            .select(*COUNT_COLUMNS, "file_year").distinct())


def typed_counts(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed count rows and the malformed rows that were dropped.

    A row is malformed when a numeric field is not a base-10 integer after
    trimming, or ``data_interval`` is not ``<digits>.<digits>``.
    """
    trimmed = trim_all(raw)
    numeric = ["year", "month", "day", "day_of_week", "collection_interval", "class_f2", "class_f4"]
    ok = F.lit(True)
    for c in numeric:
        ok = ok & F.coalesce(F.col(c).rlike(SIGNED_INTEGER_TEXT)
                             & F.col(c).try_cast("int").isNotNull(), F.lit(False))
    ok = ok & F.coalesce(F.col("data_interval").rlike(r"^[0-9]+\.[0-9]+$"), F.lit(False))
    flagged = trimmed.withColumn("_ok", ok)
    good = flagged.filter("_ok").select(
        "rc_station", *[F.col(c).cast("int").alias(c) for c in numeric[:5]], "data_interval",
        *[F.col(c).cast("int").alias(c) for c in numeric[5:]], "source_file")
    bad = flagged.filter(~F.col("_ok")).drop("_ok")
    return good, bad


def counts_by_node(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Cars and buses counted at each node in each quarter hour.

    Rows of unknown stations and exact repeats go; each station keeps only the
    rows of its newest yearly file; non-integer counts drop; each count row
    joins every node its station measures.
    """
    rows = with_file_year(_known_stations(trim_all(raw), stations))
    newest = rows.groupBy("rc_station").agg(F.max("file_year").alias("_newest"))
    kept = (rows.join(newest, "rc_station").filter(F.col("file_year") == F.col("_newest"))
            .select(*COUNT_COLUMNS).distinct()
            .filter(F.col("class_f2").rlike(INTEGER_TEXT) & F.col("class_f4").rlike(INTEGER_TEXT)))
    hour = F.split_part(F.col("data_interval"), F.lit("."), F.lit(1)).try_cast("int")
    quarter = F.split_part(F.col("data_interval"), F.lit("."), F.lit(2)).try_cast("int")
    minute = (F.when(quarter == 1, 0).when(quarter == 2, 15).when(quarter == 3, 30).otherwise(45))
    parsed = kept.select(
        "rc_station", *[F.col(c).try_cast("int").alias(c) for c in ("year", "month", "day",
                                                                    "day_of_week")],
        hour.alias("hour"), minute.alias("minute"),
        F.col("class_f2").cast("long").alias("cars"), F.col("class_f4").cast("long").alias("buses"))
    st = broadcast_if_small(stations.select("node_id", "rc_station", "direction", "segment_length"))
    return parsed.join(st, "rc_station")


def arrival_rates(raw: DataFrame, stations: DataFrame) -> DataFrame:
    """Car and bus arrival rates per counted node and quarter hour: ceil(count / length)."""
    rate = lambda c: F.ceil(F.col(c) / F.col("segment_length")).cast("long")
    return counts_by_node(raw, stations).select(
        "node_id", "rc_station", "direction", "year", "month", "day", "day_of_week", "hour", "minute",
        rate("cars").alias("car_rate"), rate("buses").alias("bus_rate"))


def slot_coverage(rates: DataFrame) -> DataFrame:
    """Distinct reporting nodes per (hour, minute) over all dates."""
    return rates.groupBy("hour", "minute").agg(F.count_distinct("node_id").alias("nodes"))


def node_rates(rates: DataFrame, factor: int = 5) -> DataFrame:
    """Mean scaled car rate per node and quarter hour of each day, truncated."""
    return (rates.groupBy("node_id", "year", "month", "day", "hour", "minute")
            .agg(F.avg(F.col("car_rate") * factor).alias("_m"))
            .withColumn("lambda_car", F.coalesce(F.col("_m"), F.lit(0.0)).cast("long"))
            .drop("_m"))


def smooth_rates(rates_per_node: DataFrame, groups: DataFrame, window: int = 4) -> DataFrame:
    """Smoothed daily rate profile per node group, copied to each member node.

    Ungrouped nodes form their own group ``sgrp_<node_id>``.  Node means per
    slot are averaged per group and ``totalmin = (hour-1)*60 + minute``; a
    trailing mean over up to ``window`` rows, rounded half-to-even to 2
    places, gives the rate.
    """
    grouped = (rates_per_node.join(broadcast_if_small(groups), "node_id", "left")
               .withColumn("simgrouping", F.coalesce(
                   F.col("simgrouping"), F.concat(F.lit("sgrp_"), F.col("node_id").cast("string")))))
    per_node = (grouped.groupBy("node_id", "simgrouping", "hour", "minute")
                .agg(F.avg("lambda_car").alias("_node_mean"))
                .withColumn("totalmin", ((F.col("hour") - 1) * 60 + F.col("minute")).cast("int")))
    per_group = per_node.groupBy("simgrouping", "totalmin").agg(F.avg("_node_mean").alias("_g"))
    w = Window.partitionBy("simgrouping").orderBy("totalmin").rowsBetween(-(window - 1), 0)
    profile = per_group.withColumn("rate", F.bround(F.avg("_g").over(w), 2)).drop("_g")
    members = per_node.select("node_id", "simgrouping").distinct()
    return members.join(profile, "simgrouping").select("node_id", "simgrouping", "totalmin", "rate")


def relative_rates(profiles: DataFrame) -> DataFrame:
    """Each node's rate against the mean over all nodes in the same slot."""
    slot = profiles.groupBy("totalmin").agg(F.avg("rate").alias("slot_mean"))
    return (profiles.join(slot, "totalmin")
            .select("node_id", "totalmin", "rate", "slot_mean",
                    (F.col("rate") - F.col("slot_mean")).alias("diff"),
                    F.when(F.col("slot_mean") != 0, F.col("rate") / F.col("slot_mean")).alias("ratio")))


def weekday_factors(profile: DataFrame) -> DataFrame:
    """The weekday profile in long form: (minute_of_day, weekday, factor)."""
    cols = [f"weekday_{d}" for d in range(7)]
    long = profile.unpivot("minute_of_day", cols, "weekday_name", "factor")
    return long.select("minute_of_day",
                       F.regexp_extract("weekday_name", r"([0-9]+)$", 1).cast("int").alias("weekday"),
                       "factor")


def expected_demand(ratios: DataFrame, profile: DataFrame, base: float = 15.0) -> DataFrame:
    """Expected arrivals per node, weekday and slot: ratio x factor x base."""
    factors = broadcast_if_small(weekday_factors(profile).withColumnRenamed("minute_of_day", "totalmin"))
    return (ratios.filter(F.col("ratio").isNotNull())
            .join(factors, "totalmin")
            .select("node_id", "weekday", "totalmin",
                    (F.col("ratio") * F.col("factor") * F.lit(float(base))).alias("expected")))
