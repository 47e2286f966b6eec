"""The forest for many rows: what it learns, and that copies of a row cost nothing more."""

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import functions as F

from streetflow.operators import models
from streetflow.operators.forests import best_splits, distinct_rows
from streetflow.operators.models import assemble_features


def test_best_split_parts_the_labels():
    # Two nodes, one tried feature, three bins, labels 0 and 1.
    counts = np.array([[[[5, 0], [3, 0], [0, 4]]], [[[2, 2], [1, 1], [3, 3]]]], float)
    helps, tried, last, own, left, right = best_splits(counts)
    assert helps.tolist() == [True, False]
    assert (tried[0], last[0], own[0], left[0], right[0]) == (0, 1, 1 / 3, 0, 1)


def test_forest_learns_where_two_features_differ(spark):
    rows = (spark.range(4000).select(*[(F.xxhash64("id", F.lit(c)) % 1000).cast("double").alias(c) for c in "abc"])
            .withColumn("type", F.when((F.col("a") > 0) != (F.col("b") > 300), "Bus").otherwise("Car")))
    model = models.fit_classifier(rows, models.large_forest_classifier(trees=20, depth=8), ["a", "b", "c"])
    right = F.avg((F.col("prediction") == F.col("label")).cast("int"))
    assert model.transform(models.with_bus_label(rows)).agg(right).first()[0] > 0.95


def test_copies_of_a_row_are_counted_once(spark):
    rows = spark.range(30_000).select((F.col("id") % 7).cast("double").alias("a"), (F.col("id") % 2).alias("label"))
    bins = Bucketizer(splitsArray=[[-np.inf, 2, 4, np.inf]], inputCols=["v0"], outputCols=["b0"])
    blocks = distinct_rows(assemble_features(["a"]).transform(rows), bins).collect()
    counts = np.concatenate([np.frombuffer(b.n, np.int64) for b in blocks])
    assert len(counts) == 6 and counts.sum() == 30_000
