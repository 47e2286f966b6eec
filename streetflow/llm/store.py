"""Reading the text tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetflow.session import run_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def kept(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Later steps start from the written table, so a lost executor costs no
    recomputation of what came before, and several readers share one pass.
    """
    path = os.path.join(run_dir(df.sparkSession, job), "data")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_fold(id_col: str, folds: int) -> Column:
    """A fixed fold number of each row, from the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def sampled_share(id_col: str, share: Column) -> Column:
    """True for about ``share`` of all ids, always the same ones."""
    return F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1_000_000)) < share * 1_000_000
