"""Running totals over range partitions against exact sums."""

import numpy as np
from pyspark.sql import functions as F

from streetflow.functions.ordered import cumulative_sums


def test_running_totals_of_many_distinct_values_are_exact(spark):
    n = 150_000
    # More rows in a partition than range partitioning samples.
    rows = spark.range(0, n, numPartitions=12).select(
        (F.xxhash64("id") / F.lit(2.0 ** 40)).alias("score"), (F.col("id") % 7).alias("n"))
    found = cumulative_sums(rows, "score", ["n"], partitions=8).toPandas().sort_values("score")
    assert len(found) == n
    assert np.array_equal(found["n_cum"].to_numpy(), found["n"].cumsum().to_numpy())
