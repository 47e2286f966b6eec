"""Exact k-means on whole-number vectors with heap-ordered bounds.

For each vector, the gap between its distances to the second-nearest centroid and
to its own tells how far centroids may move before it can change its cluster.
Every block of vectors has a heap of gaps for each cluster.  Movements add up to
one number for each cluster, so a round pops only the vectors whose gap is used
up and compares just these with all centroids again.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetflow.llm.store import read_table
from streetflow.session import run_dir
from streetflow.sources.storage import remove_own

BLOCK = "ids array<long>, kind string, points binary, sizes array<int>, keys binary, rows binary, moved array<long>"


@dataclass
class Clusters:
    """``rows`` has (id, cluster, distance), the distance squared; ``centroids`` are whole numbers.

    ``compared[r]`` is the number of vectors that round r compared with all centroids.
    """

    rows: DataFrame
    centroids: list[list[int]]
    compared: list[int]


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of each point to each centroid: floating point up to 2 ** 53, whole numbers beyond."""
    largest = max(int(np.abs(points).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    number = float if 4 * points.shape[1] * largest ** 2 < 2 ** 53 else object
    p, c = points.astype(number), centroids.astype(number)
    return (p * p).sum(axis=1)[:, None] - 2 * (p @ c.T) + (c * c).sum(axis=1)[None, :]


def reassign(points: np.ndarray, heaps: list[list[tuple[float, int]]], new: range, centroids: np.ndarray,
             spent: list[float]) -> tuple[np.ndarray, int]:
    """Put the rows ``new`` and all rows with a used-up gap under their nearest centroid.

    ``heaps[c]`` has (gap plus what cluster c had spent then, row).  Returns how the
    clusters' sums and sizes changed, and how many rows were compared.
    """
    rows, left = list(new), []
    for c, heap in enumerate(heaps):
        while heap and heap[0][0] <= spent[c]:
            rows.append(heapq.heappop(heap)[1])
            left.append(c)
    change = np.zeros((len(centroids), points.shape[1] + 1), dtype=np.int64)
    if not rows:
        return change, 0
    exact = squared_distances(points[rows], centroids)
    nearest = exact.argmin(axis=1)
    far = np.sqrt(exact.astype(float))
    own = far[np.arange(len(rows)), nearest]
    far[np.arange(len(rows)), nearest] = np.inf
    # A little less than the gap, so that rounding can't hide an equal distance.
    gaps = far.min(axis=1) - own - 1e-6 * (1 + own)
    for row, c, gap in zip(rows, nearest.tolist(), gaps.tolist()):
        heapq.heappush(heaps[c], (gap + spent[c], row))
    counted = np.column_stack([points[rows].astype(np.int64), np.ones(len(rows), dtype=np.int64)])
    np.add.at(change, nearest, counted)
    np.subtract.at(change, np.array(left, dtype=int), counted[len(new):])
    return change, len(rows)


def _unpack(block: tuple, dims: int) -> tuple[np.ndarray, list[list[tuple[float, int]]]]:
    points = np.frombuffer(block.points, dtype=block.kind).reshape(-1, dims)
    pairs = list(zip(np.frombuffer(block.keys).tolist(), np.frombuffer(block.rows, dtype=np.int32).tolist()))
    ends = np.cumsum(block.sizes).tolist()
    return points, [pairs[a:b] for a, b in zip([0, *ends], ends)]


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3, scale: int = 1024, dims: int = 64,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> Clusters:
    """Clusters of all vectors with exactly ``dims`` components; each component x counts as floor(scale * x).

    The ``k`` vectors with the smallest SHA-256 of "<seed>:<id>" are the first
    centroids.  Each round assigns every vector to its nearest centroid (the one
    with the smaller number, if two are as near) and moves each centroid to the
    mean of its vectors, rounded down; one without vectors stays.  The vectors are
    assigned once more at the end.  Vectors that are null, of another length, or
    with a component that is null or not finite take no part.  Repeated rows each
    count.  Without vectors there are no centroids and no rows.  Scaled components
    are to stay below 2 ** 28 in size, so that squared distances are whole 64-bit numbers.
    """
    spark = vectors.sparkSession
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    whole = (vectors.where((F.size(vector_col) == dims) & ~F.exists(vector_col, bad))
             .select(F.col(id_col).cast("long").alias("id"),
                     F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("v")))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    centroids = np.array([r["v"] for r in whole.orderBy(order.asc_nulls_last(), "v").limit(k).collect()], dtype=object)
    if not len(centroids):
        return Clusters(whole.selectExpr("id", "0 AS cluster", "0L AS distance"), [], [])
    k = len(centroids)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row for each batch of vectors, in the smallest number type that holds them."""
        for batch in batches:
            points = np.array(batch["v"].tolist(), dtype=np.int64).reshape(-1, dims)
            kind = next(t for t in ("<i2", "<i4", "<i8") if t == "<i8" or np.abs(points).max(initial=0) < np.iinfo(t).max)
            ids = [None if pd.isna(i) else int(i) for i in batch["id"]]
            yield pd.DataFrame([(ids, kind, points.astype(kind).tobytes(), [0] * k, b"", b"", [])],
                               columns=[c.split()[0] for c in BLOCK.split(", ")])

    def turn(centroids: np.ndarray, spent: list[float]):
        def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for block in batch.itertuples(index=False):
                    points, heaps = _unpack(block, dims)
                    new = range(0 if block.keys else len(points))
                    change, compared = reassign(points, heaps, new, centroids, spent)
                    pairs = [p for heap in heaps for p in heap]
                    yield pd.DataFrame([(block.ids, block.kind, block.points, [len(h) for h in heaps],
                                         np.array([key for key, _ in pairs]).tobytes(),
                                         np.array([row for _, row in pairs], dtype=np.int32).tobytes(),
                                         [*change.ravel().tolist(), compared])], columns=batch.columns)
        return blocks

    def assigned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples(index=False):
                points, heaps = _unpack(block, dims)
                cluster = np.zeros(len(points), dtype=int)
                for c, heap in enumerate(heaps):
                    cluster[[row for _, row in heap]] = c
                exact = squared_distances(points, last)[np.arange(len(points)), cluster]
                yield pd.DataFrame({"id": pd.array(list(block.ids), dtype="Int64"), "cluster": cluster,
                                    "distance": exact.astype(np.int64)})

    sums = [[0] * (dims + 1) for _ in range(k)]
    spent, compared = [0.0] * k, []
    blocks, path = whole.mapInPandas(pack, BLOCK), None
    for step in range(rounds + 1):
        last, before = centroids, path
        path = os.path.join(run_dir(spark, "clusters"), "blocks")
        blocks.mapInPandas(turn(centroids, spent), BLOCK).write.parquet(path)
        blocks = spark.read.schema(BLOCK).parquet(path)
        if before:
            remove_own(spark, before)
        change = {r["pos"]: r["n"] for r in blocks.select(F.posexplode("moved").alias("pos", "n"))
                  .groupBy("pos").agg(F.sum("n").alias("n")).collect()}
        compared.append(change[k * (dims + 1)])
        if step == rounds:
            break
        sums = [[s + change[c * (dims + 1) + i] for i, s in enumerate(of)] for c, of in enumerate(sums)]
        centroids = np.array([[s // of[-1] for s in of[:-1]] if of[-1] else list(old)
                              for of, old in zip(sums, last)], dtype=object)
        drift = [float(sum((a - b) ** 2 for a, b in zip(new, old))) ** 0.5 * (1 + 1e-9) for new, old in zip(centroids, last)]
        # Its own movement and the largest of the others use up a cluster's gaps.
        spent = [s + drift[c] + max([*drift[:c], *drift[c + 1:]], default=0.0) for c, s in enumerate(spent)]
    return Clusters(blocks.mapInPandas(assigned, "id long, cluster int, distance long"),
                    [[int(x) for x in c] for c in last], compared)


def run_embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of all embeddings: each vector's cluster and distance, with the cluster's and the whole inertia."""
    found = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    sums = {r["cluster"]: r["inertia"] for r in found.rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    # One row for each centroid.
    clusters = spark.createDataFrame([(c, sums.get(c, 0), sum(sums.values()), ",".join(map(str, v)))
                                      for c, v in enumerate(found.centroids)],
                                     "cluster int, cluster_inertia long, inertia long, centroid string")
    return found.rows.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2("centroid", 256).alias("centroid_sha256"))
