"""Noise jobs: seeded incidents, observation loss and the whole noisy trace."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetflow.operators import edges as ed
from streetflow.operators import perturb as pt
from streetflow.operators import vehicles as ve
from streetflow.plans.common import table
from streetflow.session import run_dir, work_dir

NOISE_SEED = 20240


def run_sample_incidents(spark: SparkSession, data_dir: str, seed: int = NOISE_SEED) -> DataFrame:
    return pt.sample_incidents(table(spark, data_dir, "positions"), table(spark, data_dir, "road_nodes"),
                               seed)


def run_incident_impact(spark: SparkSession, data_dir: str, seed: int = NOISE_SEED) -> DataFrame:
    """Extra vehicle-seconds that each drawn incident causes on its approach roads."""
    work_dir(spark)
    trace = table(spark, data_dir, "positions")
    return pt.incident_impact(trace, pt.sample_incidents(trace, table(spark, data_dir, "road_nodes"), seed))


def run_drop_observations(spark: SparkSession, data_dir: str, seed: int = NOISE_SEED) -> DataFrame:
    return pt.drop_observations(table(spark, data_dir, "positions"), 0.05, seed)


def run_add_trace_noise(spark: SparkSession, data_dir: str, seed: int = NOISE_SEED) -> DataFrame:
    """The noisy trace, stored by day."""
    noisy = pt.add_noise(table(spark, data_dir, "positions"), table(spark, data_dir, "road_nodes"), seed)
    path = os.path.join(run_dir(spark, "noisy_trace"), "trace")
    day = F.floor(F.col("time") / 86400).cast("int")
    (noisy.withColumn("day", day).hint("rebalance", F.col("day")).write.mode("overwrite")
     .partitionBy("day").parquet(path))
    return spark.read.parquet(path).select(*pt.NOISY_COLUMNS)


def run_noisy_edge_features(spark: SparkSession, data_dir: str, seed: int = NOISE_SEED) -> DataFrame:
    """The congestion panel computed from the noisy trace, as the forecasts
    are trained on noisy data."""
    noisy = pt.add_noise(table(spark, data_dir, "positions"), table(spark, data_dir, "road_nodes"), seed)
    return ed.edge_features(noisy, table(spark, data_dir, "road_edges"), table(spark, data_dir, "road_nodes"))


def run_noisy_vehicle_features(spark: SparkSession, data_dir: str, seed: int = NOISE_SEED) -> DataFrame:
    """Vehicle features from the noisy trace; speeds are then in thousandths
    of a degree per second, since positions are latitude and longitude."""
    noisy = pt.add_noise(table(spark, data_dir, "positions"), table(spark, data_dir, "road_nodes"), seed)
    return ve.vehicle_features(noisy, table(spark, data_dir, "road_edges"), table(spark, data_dir, "road_nodes"))
