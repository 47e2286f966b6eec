"""Streaming jobs: exactly-once ingest across restarts, late rows counted,
replayed batches harmless."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from streetflow.operators.network import edge_geometry
from streetflow.plans.ingest import TRACE_INGEST_SQL, run_ingest_trace_xml
from streetflow.sources.tables import load_table
from streetflow.streaming import latest_position
from streetflow.streaming import ingest as stream_ingest
from tests.oracle import assert_matches


def _split_copy(spark, src_dir, name, parts):
    """Write a table as several files in a fresh folder (one per arrival)."""
    folder = tempfile.mkdtemp(prefix="streetflow-stream-src-")
    df = load_table(spark, src_dir, name)
    keyed = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns[:1]), F.lit(parts)))
    for p in range(parts):
        out = os.path.join(folder, f"_stage{p}")
        keyed.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(out)
        produced = [f for f in os.listdir(out) if f.endswith(".parquet")]
        shutil.copy(os.path.join(out, produced[0]), os.path.join(folder, f"{name}{p}.parquet"))
    return folder


def test_trace_ingest_is_exactly_once_across_restart(spark, medium_dir):
    src = _split_copy(spark, medium_dir, "timesteps", 3)
    arriving = tempfile.mkdtemp(prefix="streetflow-stream-in-")
    work = tempfile.mkdtemp(prefix="streetflow-stream-out-")
    trace, checkpoint = os.path.join(work, "trace"), os.path.join(work, "cp")
    for p in range(3):
        shutil.copy(os.path.join(src, f"timesteps{p}.parquet"), arriving)
        query = stream_ingest.start_trace_ingest(stream_ingest.timestep_stream(spark, arriving), trace,
                                                 checkpoint)
        query.awaitTermination()
    got = spark.read.parquet(trace)
    assert_matches(got, stream_ingest.STREAM_TRACE_INGEST_SQL, medium_dir)


def test_flatten_matches_sql(spark, data_root):
    d = f"{data_root}/odd"
    assert_matches(run_ingest_trace_xml(spark, d), TRACE_INGEST_SQL, d)


@pytest.fixture(scope="module")
def folder_tables(spark, small_dir):
    """The sample tables, each stored as a folder of several files."""
    folder = tempfile.mkdtemp(prefix="streetflow-stream-folders-")
    for name in ("positions", "timesteps", "road_edges", "road_nodes"):
        load_table(spark, small_dir, name).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_trace_ingest_streams_a_table_stored_as_a_folder(spark, folder_tables, small_dir):
    assert_matches(stream_ingest.run_stream_trace_ingest(spark, folder_tables), stream_ingest.STREAM_TRACE_INGEST_SQL,
                   small_dir)


def test_latest_positions_stream_a_table_stored_as_a_folder(spark, folder_tables, small_dir):
    assert_matches(latest_position.run_vehicle_latest_position_upsert(spark, folder_tables),
                   latest_position.LATEST_POSITION_SQL, small_dir)
