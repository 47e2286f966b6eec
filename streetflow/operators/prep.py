"""Sampling, splits and feature preparation for the models.

Every random choice is a hash of (seed, purpose, id), so a split is a pure
function of the row and survives reruns, retries and repartitioning.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetflow.functions import draws
from streetflow.functions.ordered import cumulative_sums
from streetflow.functions.sizing import broadcast_if_small

SEED = 5043


def random_split(df: DataFrame, key: str = "id", weights=(0.8, 0.2), seed: int = SEED,
                 purpose: str = "random_split") -> DataFrame:
    """Add ``part``: index of the weight range the row's draw falls in."""
    total = float(sum(weights))
    bounds = np.cumsum([w / total for w in weights])[:-1]
    u = draws.uniform(seed, purpose, F.col(key))
    part = F.lit(len(weights) - 1)
    for i in reversed(range(len(bounds))):
        part = F.when(u < float(bounds[i]), F.lit(i)).otherwise(part)
    return df.withColumn("part", part.cast("int"))


def downsample_majority(df: DataFrame, holdout: float = 0.1, keep: float = 0.1,
                        minority: str = "Bus", type_col: str = "type", key: str = "id",
                        seed: int = SEED) -> DataFrame:
    """Add ``split``: 'holdout' (drawn independently of class), 'train' (every
    remaining minority row and a ``keep`` share of the rest) or 'dropped'."""
    h = draws.uniform(seed, "holdout", F.col(key))
    k = draws.uniform(seed, "keep_majority", F.col(key))
    split = (F.when(h < holdout, "holdout")
             .when(F.col(type_col) == minority, "train")
             .when(k < keep, "train").otherwise("dropped"))
    return df.withColumn("split", split)


def class_counts(*frames: DataFrame, type_col: str = "type") -> DataFrame:
    """Bag union of per-class tables with the row count and share per class."""
    union = frames[0].select(type_col)
    for extra in frames[1:]:
        union = union.unionByName(extra.select(type_col))
    counts = union.groupBy(type_col).agg(F.count(F.lit(1)).alias("vehicles"))
    total = counts.agg(F.sum("vehicles").alias("_all"))
    return (counts.crossJoin(total)
            .select(type_col, "vehicles", (F.col("vehicles") / F.col("_all")).alias("share")))


def ordered_row_number(df: DataFrame, group_col: str, tie_col: str) -> DataFrame:
    """Add ``row_number`` in (group_col, tie_col) order without a global window.

    Rows are counted per ``group_col`` value, those counts are turned into
    offsets by a distributed running sum, and rows are numbered inside each
    group.
    """
    sizes = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("_n"))
    offsets = cumulative_sums(sizes, group_col, ["_n"]).select(
        group_col, (F.col("_n_cum") - F.col("_n")).alias("_offset"))
    inside = Window.partitionBy(group_col).orderBy(tie_col)
    return (df.join(broadcast_if_small(offsets), group_col)
            .withColumn("row_number", F.col("_offset") + F.row_number().over(inside))
            .drop("_offset"))


def chronological_split(df: DataFrame, order_col: str = "interval_id", tie_col: str = "edge",
                        train: float = 0.9) -> DataFrame:
    """Add ``split``: 'train' for rows with row_number / n <= train, else 'test'."""
    numbered = ordered_row_number(df, order_col, tie_col)
    n = df.agg(F.count(F.lit(1)).alias("_total"))
    return (numbered.crossJoin(n)
            .withColumn("split", F.when(F.col("row_number") / F.col("_total") <= train, "train")
                        .otherwise("test"))
            .drop("_total", "row_number"))


def interleaved_folds(df: DataFrame, k: int = 5, col: str = "interval_id") -> DataFrame:
    """Add ``fold = col mod k``."""
    return df.withColumn("fold", F.pmod(F.col(col), F.lit(k)).cast("int"))


def commoner_value(df: DataFrame, col: str) -> DataFrame:
    """One row: the most frequent value of ``col`` (ties to the smaller value)."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    return counts.agg(F.min(F.struct((-F.col("_c")).alias("_neg"), F.col(col).alias("_v")))
                      .alias("_m")).select(F.col("_m._v").alias(f"_top_{col}"))


def one_hot_flags(df: DataFrame, flags=("border_edge", "two_way_edge"),
                  names=("border_slot", "two_way_slot")) -> DataFrame:
    """Encode each 0/1 flag as one slot that is 1 for its commoner value."""
    out = df
    for flag, name in zip(flags, names):
        out = (out.crossJoin(commoner_value(df, flag))
               .withColumn(name, (F.col(flag) == F.col(f"_top_{flag}")).cast("int"))
               .drop(f"_top_{flag}"))
    return out


def scale_features(df: DataFrame, cols, key: str = "id") -> DataFrame:
    """Divide each feature by its sample standard deviation (0 when it is 0)."""
    sd = df.agg(*[F.stddev_samp(c).alias(f"_sd_{c}") for c in cols])
    return df.crossJoin(sd).select(key, *[
        F.when(F.coalesce(F.col(f"_sd_{c}"), F.lit(0.0)) == 0, F.lit(0.0))
        .otherwise(F.col(c) / F.col(f"_sd_{c}")).alias(c) for c in cols])


def pca_features(df: DataFrame, cols, k: int = 3, key: str = "id") -> DataFrame:
    """Project rows onto the ``k`` leading eigenvectors of the sample covariance.

    The d x d covariance comes from one distributed aggregate; only that small
    matrix is decomposed on the driver.  Each vector is signed so its
    largest-magnitude entry is positive; projections are not centred.
    """
    d = len(cols)
    cov_row = df.agg(*[F.covar_samp(a, b).alias(f"{i}_{j}")
                       for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]).first()
    cov = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            value = cov_row[f"{i}_{j}"] or 0.0
            cov[i, j] = cov[j, i] = value
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    comps = []
    for idx in order:
        v = vectors[:, idx]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append(v)
    projections = []
    for n, v in enumerate(comps, start=1):
        expr = F.lit(0.0)
        for c, weight in zip(cols, v):
            expr = expr + F.col(c).cast("double") * float(weight)
        projections.append(expr.alias(f"pc{n}"))
    return df.select(key, *projections)


def feature_correlation(df: DataFrame, cols) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, in long form.

    NULL when either column has zero variance; the diagonal is 1 otherwise.
    """
    aggs = [F.stddev_samp(c).alias(f"_sd{i}") for i, c in enumerate(cols)]
    aggs += [F.corr(a, b).alias(f"_c{i}_{j}") for i, a in enumerate(cols)
             for j, b in enumerate(cols) if j > i]
    row = df.agg(*aggs)
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            valid = (F.coalesce(F.col(f"_sd{i}"), F.lit(0.0)) > 0) & (F.coalesce(F.col(f"_sd{j}"),
                                                                                 F.lit(0.0)) > 0)
            value = F.lit(1.0) if i == j else F.col(f"_c{lo}_{hi}")
            pairs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                  F.when(valid, value).alias("corr")))
    return row.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.*")


def describe_features(df: DataFrame, cols) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each column."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], list(cols), "feature", "value")
    return long.groupBy("feature").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"), F.min("value").alias("min"),
        F.max("value").alias("max"))
