"""Shared job plumbing: loading a data folder and storing reusable results."""

from __future__ import annotations

import os
from typing import Callable

from pyspark.sql import DataFrame, SparkSession

from streetflow.session import run_dir
from streetflow.sources.storage import stamp
from streetflow.sources.tables import load_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return load_table(spark, data_dir, name)


def _registry(spark: SparkSession) -> dict:
    reg = getattr(spark, "_streetflow_stored", None)
    if reg is None:
        reg = {}
        setattr(spark, "_streetflow_stored", reg)
    return reg


def stored(spark: SparkSession, name: str, data_dir: str, build: Callable[[], DataFrame],
           partition_by: list[str] | None = None) -> DataFrame:
    """Compute ``build()`` once per session and state of a data folder, store it
    as Parquet in the working folder and return the stored rows.

    Later jobs that start from the same intermediate table (the panel, the
    vehicle features) read it instead of recomputing its lineage.
    """
    reg = _registry(spark)
    key = (name, data_dir, stamp(spark, data_dir))
    if key not in reg:
        path = os.path.join(run_dir(spark, name), "data")
        df = build()
        writer = df.write.mode("overwrite")
        if partition_by:
            df = df.repartition(*partition_by)
            writer = df.write.mode("overwrite").partitionBy(*partition_by)
        writer.parquet(path)
        reg[key] = (path, df.columns)
    path, columns = reg[key]
    return spark.read.parquet(path).select(*columns)


def forget_stored(spark: SparkSession) -> None:
    """Drop the session's references to stored intermediate tables."""
    _registry(spark).clear()


def output_path(spark: SparkSession, job: str, name: str) -> str:
    """Path for one named output of a fresh run of ``job``."""
    return os.path.join(run_dir(spark, job), name)
