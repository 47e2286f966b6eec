"""The job that turns expected demand and the bus timetable into the simulator's input."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from streetflow.operators.departures import DEPARTURE_COLUMNS, bus_departures, car_departures, write_departures_xml
from streetflow.plans.common import table
from streetflow.plans.counts import run_expected_demand
from streetflow.session import run_dir, work_dir

DEPARTURE_SEED = 20240


def plan_departures(spark: SparkSession, data_dir: str, out_dir: str, day: int = 0, weekday: int = 0,
                    seed: int = DEPARTURE_SEED) -> DataFrame:
    """One row for each vehicle that departs on ``day``; also written to ``out_dir`` as the simulator's XML file.

    The same seed gives the same vehicles.
    """
    work_dir(spark)
    nodes, edges = table(spark, data_dir, "road_nodes"), table(spark, data_dir, "road_edges")
    cars = car_departures(run_expected_demand(spark, data_dir), nodes, edges, table(spark, data_dir, "planned_routes"), day, weekday, seed)
    stored = os.path.join(out_dir, "departures")
    cars.unionByName(bus_departures(table(spark, data_dir, "bus_lines"), nodes, edges, day)).write.parquet(stored)
    departures = spark.read.parquet(stored)
    write_departures_xml(departures, os.path.join(out_dir, "xml"))
    return departures.select(DEPARTURE_COLUMNS)


def run_plan_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_departures(spark, data_dir, run_dir(spark, "departures"))
