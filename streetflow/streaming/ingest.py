"""Continuous trace ingest: newly arriving simulator timesteps are flattened
and appended to the day-partitioned trace, exactly once.

The file sink records committed files in its own log, and the checkpoint
records which input files were read, so a stop and restart neither loses nor
repeats rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from streetflow import schemas
from streetflow.plans.ingest import TRACE_COLUMNS, TRACE_INGEST_SQL, flatten_timesteps
from streetflow.session import run_dir
from streetflow.sources.tables import table_stream

# The stream stores exactly the rows of the batch ingest of the same files.
STREAM_TRACE_INGEST_SQL = TRACE_INGEST_SQL


def timestep_stream(spark: SparkSession, folder: str, pattern: str = "timesteps*.parquet") -> DataFrame:
    """Timestep files of a folder as a stream, in arrival order."""
    return table_stream(spark, folder, pattern, schemas.TIMESTEPS)


def start_trace_ingest(stream: DataFrame, trace_path: str, checkpoint: str, available_now: bool = True):
    """Start the query appending flattened rows to ``trace_path`` by day."""
    writer = (flatten_timesteps(stream).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).partitionBy("day").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(trace_path)


def run_stream_trace_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every timestep file of the folder and return the stored trace."""
    base = run_dir(spark, "trace_stream")
    trace_path, checkpoint = os.path.join(base, "trace"), os.path.join(base, "checkpoint")
    query = start_trace_ingest(timestep_stream(spark, data_dir), trace_path, checkpoint)
    query.awaitTermination()
    return spark.read.parquet(trace_path).select(*TRACE_COLUMNS)

