"""Trace ingest: flatten simulator timesteps into the typed trace by day."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetflow.functions.clock import day_of
from streetflow.plans.common import table
from streetflow.session import run_dir
from streetflow.sources.files import read_trace_xml

TRACE_COLUMNS = ["time", "id", "x", "y", "angle", "type", "speed", "pos", "lane", "slope", "day"]


def flatten_timesteps(timesteps: DataFrame) -> DataFrame:
    """One row per vehicle element of each timestep.

    Times, headings and slopes are truncated toward zero; an empty or NULL
    vehicle list yields no rows; repeated elements are kept.
    """
    rows = timesteps.select("_time", F.inline("vehicle"))
    time = F.col("_time").cast("long")
    return rows.select(
        time.alias("time"), F.col("_id").alias("id"), F.col("_x").alias("x"),
        F.col("_y").alias("y"), F.col("_angle").cast("int").alias("angle"),
        F.col("_type").alias("type"), F.col("_speed").alias("speed"), F.col("_pos").alias("pos"),
        F.col("_lane").alias("lane"), F.col("_slope").cast("int").alias("slope"),
        day_of(time).alias("day"))


def write_trace_by_day(trace: DataFrame, path: str) -> None:
    """Store a trace partitioned by day; only the days present are replaced.

    Rows of a day are gathered, and a large day is split over several tasks.
    """
    (trace.hint("rebalance", F.col("day")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def run_ingest_trace_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    path = os.path.join(run_dir(spark, "trace"), "by_day")
    write_trace_by_day(flatten_timesteps(table(spark, data_dir, "timesteps")), path)
    return spark.read.parquet(path).select(*TRACE_COLUMNS)


def ingest_xml_trace(spark: SparkSession, xml_path: str, path: str) -> DataFrame:
    """Read the simulator's XML trace files and store them by day at ``path``.

    A rerun replaces the days it reads, so it leaves no duplicates.
    """
    write_trace_by_day(flatten_timesteps(read_trace_xml(spark, xml_path)), path)
    return spark.read.parquet(path).select(*TRACE_COLUMNS)


# Expected-result SQL (DuckDB, tables as views): the flattened, typed trace.
TRACE_INGEST_SQL = """
WITH elements AS (SELECT _time, unnest(vehicle) AS v FROM timesteps)
SELECT CAST(trunc(_time) AS BIGINT) AS time, v._id AS id, v._x AS x, v._y AS y,
       CAST(trunc(v._angle) AS INTEGER) AS angle, v._type AS type, v._speed AS speed, v._pos AS pos,
       v._lane AS lane, CAST(trunc(v._slope) AS INTEGER) AS slope,
       CAST(trunc(_time) AS BIGINT) // 86400 AS day
FROM elements
"""
