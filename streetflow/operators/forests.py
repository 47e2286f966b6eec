"""A random forest for many millions of rows, grown level by level on all of them.

Rows with the same binned features and label are counted once, so the forest works
on distinct rows and their numbers.  Every level is one Spark job: tasks count the
rows of each open node by feature and bin, and each tree's best splits are found
from the sums.
"""

from __future__ import annotations

import math
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import Bucketizer, QuantileDiscretizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetflow.session import work_dir

# Functions travel with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rows that are counted together; fewer would spend the time on adding up sums.
PACK_ROWS = 1 << 18


def _values(df: DataFrame, n: int) -> DataFrame:
    """Add the slots of ``features`` as columns v0, v1, ..."""
    return (df.withColumn("_v", vector_to_array("features"))
            .withColumns({f"v{i}": F.col("_v")[i] for i in range(n)}).drop("_v"))


def _binned(df: DataFrame, bucketizer: Bucketizer) -> DataFrame:
    bins = bucketizer.getOutputCols()
    return bucketizer.transform(_values(df, len(bins))).withColumns({b: F.col(b).cast("int") for b in bins})


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of rows as bytes: their bins and label, one feature after the other, and their numbers."""
    def block(held):
        rows = pd.concat(held)
        return pd.DataFrame({"bins": [rows.drop(columns="n").to_numpy(np.uint8).T.tobytes()],
                             "n": [rows["n"].to_numpy(np.int64).tobytes()]})

    held = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= PACK_ROWS:
            yield block(held)
            held = []
    if held:
        yield block(held)


def distinct_rows(df: DataFrame, bucketizer: Bucketizer) -> DataFrame:
    """The distinct binned rows of ``features`` and ``label``, with their numbers, in blocks.

    They are in a fixed order, so that a rerun draws the same rows for each tree.
    """
    names = bucketizer.getOutputCols()
    return (_binned(df.select("features", F.col("label").cast("int").alias("label")), bucketizer)
            .groupBy(*names, "label").agg(F.count("*").alias("n"))
            .repartition(2 * df.sparkSession.sparkContext.defaultParallelism, *names)
            .select(*names, "label", "n").sortWithinPartitions(*names, "label").mapInPandas(_pack, "bins binary, n binary"))


def descend(bins: np.ndarray, feature: np.ndarray, limit: np.ndarray, depth: int) -> np.ndarray:
    """Each row's place among the ``2 ** depth`` nodes of a level; below a leaf it is the leftmost."""
    flat, rows = bins.reshape(-1), np.arange(bins.shape[1])
    place = np.zeros(bins.shape[1], np.int64)
    for level in range(depth):
        node = place + ((1 << level) - 1)
        place = 2 * place + (flat[feature[node] * len(rows) + rows] > limit[node])
    return place


def best_splits(counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The split of least Gini impurity for each node.

    ``counts`` has the rows by node, tried feature, bin and label.  Returns whether a
    split helps, the tried feature, its last bin on the left, and the share of label 1
    in the node, on the left and on the right.
    """
    left = counts.cumsum(axis=2)
    total = left[:, :, -1:]
    left = left[:, :, :-1]
    right = total - left
    purity = lambda c: (c ** 2).sum(axis=-1) / np.maximum(c.sum(axis=-1), 1)
    gain = (purity(left) + purity(right) - purity(total)).reshape(len(counts), -1)
    best, node = gain.argmax(axis=1), np.arange(len(counts))
    tried, last = np.divmod(best, left.shape[2])
    share = lambda c: c[:, 1] / np.maximum(c.sum(axis=1), 1)
    return (gain[node, best] > 1e-12 * total[:, 0, 0].sum(axis=1), tried, last, share(total[:, 0, 0]),
            share(left[node, tried, last]), share(right[node, tried, last]))


class LargeForestClassifier(Estimator):
    """Forest of bootstrapped Gini trees for labels 0 and 1; each node tries the square root of the features."""

    def __init__(self, trees: int = 100, depth: int = 10, bins: int = 32, seed: int = 0):
        super().__init__()
        self.trees, self.depth, self.bins, self.seed = trees, depth, bins, seed

    def _fit(self, dataset: DataFrame) -> LargeForestModel:
        first = dataset.select("features").first()
        if first is None:
            raise ValueError("a forest needs at least one row to learn from")
        d, bins, depth, seed = len(first[0]), self.bins, self.depth, self.seed
        spark = dataset.sparkSession
        work_dir(spark)
        bucketizer = QuantileDiscretizer(numBuckets=bins, inputCols=[f"v{i}" for i in range(d)],
                                         outputCols=[f"b{i}" for i in range(d)]).fit(_values(dataset.select("features"), d))
        packed = distinct_rows(dataset, bucketizer).checkpoint()
        tries = math.ceil(math.sqrt(d))
        feature = np.zeros((self.trees, (1 << depth) - 1), np.int64)
        limit = np.full(feature.shape, bins, np.int64)
        share = np.zeros((self.trees, 1 << depth))
        opened = [np.zeros(1, np.int64)] * self.trees
        for level in range(depth):
            rng = np.random.default_rng([seed, level])
            tried = [rng.random((len(nodes), d)).argsort(axis=1)[:, :tries] for nodes in opened]
            found = _level(packed, feature, limit, opened, tried, level, bins, seed).collect()
            opened = [np.zeros(0, np.int64)] * self.trees
            below = depth - level - 1
            for tree, *columns in found:
                node, splits, chosen, last, own, left, right = map(np.array, columns)
                share[tree, node << (below + 1)] = own
                node, chosen, last, left, right = (c[splits] for c in (node, chosen, last, left, right))
                feature[tree, node + (1 << level) - 1], limit[tree, node + (1 << level) - 1] = chosen, last
                children, shares = np.concatenate([2 * node, 2 * node + 1]), np.concatenate([left, right])
                share[tree, children << below] = shares
                opened[tree] = np.sort(children[(shares > 0) & (shares < 1)])
        return LargeForestModel(bucketizer, feature, limit, share)


def _level(packed: DataFrame, feature, limit, opened, tried, level: int, bins: int, seed: int) -> DataFrame:
    """The best split of every open node of one level, a row for each tree."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = [np.zeros(t.size * bins * 2) for t in tried]
        for batch in batches:
            for values, numbers in zip(batch["bins"], batch["n"]):
                n = np.frombuffer(numbers, np.int64)
                rows, block = np.frombuffer(values, np.uint8).reshape(-1, len(n)), zlib.crc32(values)
                for tree, nodes in enumerate(opened):
                    if not len(nodes):
                        continue
                    # Drawing each row with replacement gives a Poisson number of its copies.
                    drawn = np.random.default_rng([seed, tree, block]).poisson(n)
                    kept = drawn.nonzero()[0]
                    some, drawn = rows[:, kept], drawn[kept]
                    slot = np.full(1 << level, -1)
                    slot[nodes] = np.arange(len(nodes))
                    slot = slot[descend(some, feature[tree], limit[tree], level)]
                    if len(nodes) < 1 << level:
                        kept = (slot >= 0).nonzero()[0]
                        some, drawn, slot = some[:, kept], drawn[kept], slot[kept]
                    flat, at = some.reshape(-1), np.arange(len(slot))
                    for k in range(tried[tree].shape[1]):
                        value = flat[tried[tree][slot, k] * len(slot) + at]
                        place = ((slot * tried[tree].shape[1] + k) * bins + value) * 2 + some[-1]
                        sums[tree] += np.bincount(place, drawn, len(sums[tree]))
        for tree, total in enumerate(sums):
            if total.any():
                yield pd.DataFrame({"tree": [tree], "counts": [total.tobytes()]})

    def split(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        tree = key[0]
        total = sum(np.frombuffer(c) for c in parts["counts"])
        helps, k, last, own, left, right = best_splits(total.reshape(*tried[tree].shape, bins, 2))
        chosen = tried[tree][np.arange(len(k)), k]
        return pd.DataFrame([(tree, opened[tree], helps, chosen, last, own, left, right)])

    return (packed.mapInPandas(count, "tree int, counts binary").groupBy("tree").applyInPandas(
        split, "tree int, node array<long>, splits array<boolean>, feature array<long>, last array<long>, "
               "own array<double>, l array<double>, r array<double>"))


class LargeForestModel(Model):
    """Adds ``prediction``: 1.0 where the trees' mean share of label 1 is over a half."""

    def __init__(self, bucketizer: Bucketizer, feature: np.ndarray, limit: np.ndarray, share: np.ndarray):
        super().__init__()
        self.bucketizer, self.feature, self.limit, self.share = bucketizer, feature, limit, share

    def _transform(self, dataset: DataFrame) -> DataFrame:
        feature, limit, share = self.feature, self.limit, self.share
        depth = share.shape[1].bit_length() - 1

        @F.pandas_udf("double")
        def predict(*bins: pd.Series) -> pd.Series:
            rows = np.stack([b.to_numpy(np.uint8) for b in bins])
            total = sum(s[descend(rows, f, m, depth)] for f, m, s in zip(feature, limit, share))
            return pd.Series((total > len(share) / 2).astype(float))

        names = self.bucketizer.getOutputCols()
        return (_binned(dataset, self.bucketizer).withColumn("prediction", predict(*names))
                .drop(*names, *self.bucketizer.getInputCols()))
