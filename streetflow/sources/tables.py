"""Scans of the stored input tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from streetflow import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def table_stream(spark: SparkSession, folder: str, pattern: str, schema: T.StructType,
                 bytes_per_batch: int = 2 << 30) -> DataFrame:
    """The files of a table as a stream, in arrival order.

    ``pattern`` names Parquet files in ``folder``, or folders in it that hold
    such files.  Each batch takes files up to the given size, at least one.
    """
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
            .parquet(os.path.join(folder, pattern)))


def read_parquet(spark: SparkSession, paths, merge_schema: bool = False) -> DataFrame:
    """Scan one or many Parquet folders (for example daily outputs)."""
    if isinstance(paths, str):
        paths = [paths]
    return (spark.read.option("mergeSchema", str(bool(merge_schema)).lower())
            .parquet(*paths))


def read_trace_folders(spark: SparkSession, path: str) -> DataFrame:
    """All traces under ``path``, one folder ``day=<n>`` each, as one typed table with its day.

    Columns are matched by name.  Those that a folder lacks are null in its
    rows; angle and slope may be stored as whole numbers or as doubles.
    """
    wide = [T.StructField(f.name, T.DoubleType() if f.name in ("angle", "slope") else f.dataType)
            for f in schemas.POSITIONS]
    return spark.read.schema(T.StructType([*wide, T.StructField("day", T.IntegerType())])).parquet(path)
