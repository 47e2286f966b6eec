"""The latest observation of every vehicle, merged batch by batch.

The stored table is partitioned by a hash bucket of the vehicle id; a batch
rewrites only the buckets its vehicles fall in.  Choosing the latest row is a
maximum, so replaying a batch leaves the table unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetflow.schemas import POSITIONS
from streetflow.session import run_dir
from streetflow.sources.snapshots import read_snapshot, replace_partitions
from streetflow.streaming.edge_density import position_stream

COLUMNS = [f.name for f in POSITIONS.fields]
BUCKETS = 64


def latest_rows(rows: DataFrame) -> DataFrame:
    """Per id: greatest time, ties to the smaller (lane, x, y), NULL lanes last."""
    others = [c for c in COLUMNS if c not in ("id", "time", "lane", "x", "y")]
    best = F.min(F.struct((-F.col("time")).alias("_t"), F.col("lane").isNull().alias("_nolane"),
                          "lane", "x", "y", *others, "time"))
    return rows.groupBy("id").agg(best.alias("_b")).select("id", *[f"_b.{c}" for c in COLUMNS if c != "id"])


def merge_latest(batch: DataFrame, table_path: str, buckets: int = BUCKETS) -> None:
    """Merge one batch of trace rows into the latest-position table."""
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")
    touched = [r["bucket"] for r in batch.select(bucket.alias("bucket")).distinct().collect()]
    if not touched:
        return
    stored = read_snapshot(spark, table_path)
    merged = batch.select(*COLUMNS)
    if stored is not None:
        merged = merged.unionByName(stored.filter(F.col("bucket").isin(touched)).select(*COLUMNS))
    result = latest_rows(merged).withColumn("bucket", bucket)
    replace_partitions(result, table_path, "bucket")


def run_vehicle_latest_position_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "latest_positions")
    table_path = os.path.join(base, "table")
    query = (position_stream(spark, data_dir).writeStream
             .option("checkpointLocation", os.path.join(base, "checkpoint"))
             .foreachBatch(lambda df, _id: merge_latest(df, table_path))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    latest = read_snapshot(spark, table_path)
    if latest is None:
        latest = spark.createDataFrame([], POSITIONS)
    return latest.select("id", "time", "x", "y", "angle", "type", "speed", "pos", "lane", "slope")


# Expected-result SQL (DuckDB, tables as views): the final table after all batches.
LATEST_POSITION_SQL = """
SELECT id, time, x, y, angle, type, speed, pos, lane, slope FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY time DESC, lane ASC NULLS LAST, x, y,
                                                     angle, type, speed, pos, slope) AS rn
  FROM positions) WHERE rn = 1
"""
