"""Network and trace-to-graph queries against expected-result SQL, and exact cases."""

import pytest
from pyspark.sql import functions as F

from streetflow.functions.geo import project_to_gps
from streetflow.functions.lanes import lane_from_node, lane_to_node


def test_lane_split_keeps_names_containing_to(spark):
    df = spark.createDataFrame([("Stonebridge_30toAshton_31_0",), (":8_31_0_0",), (None,)], "lane string")
    rows = df.select(lane_from_node(F.col("lane")).alias("f"), lane_to_node(F.col("lane")).alias("t")).collect()
    assert [(r.f, r.t) for r in rows] == [("Stonebridge_30", "Ashton_31"), (None, None), (None, None)]


def test_projection_corners(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 2800.0), (1000.0, 0.0), (1000.0, 2800.0), (-5.0, -1.0)],
                               "x double, y double")
    lat, lon = project_to_gps(F.col("x"), F.col("y"))
    rows = [(r[0], r[1]) for r in df.select(lat, lon).collect()]
    assert rows == [(40.750885, -73.998169), (40.768575, -73.985212), (40.743195, -73.979931),
                    (40.760918, -73.966995), (40.750885, -73.998169)]
