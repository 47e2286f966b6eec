"""Exact search for the vectors with the highest inner products, with M-trees.

One more component makes all vectors equally long; among those, the highest
inner product with a query is the smallest distance to it.  Each block of
vectors gets an M-tree: pages with a pivot, a covering radius and the distance
to the page above.  A search opens pages in the order of how near their vectors
can be.  The triangle inequality over the stored distances rules out pages and
vectors without computing their distance to the query.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streetflow.llm.store import kept, read_table

PAGE, FANOUT = 512, 12
BLOCK_ROWS, BLOCK_QUERIES = 5_000, 2_000
# Sampled vectors that give every search its first bound.
PROBES = 500


@dataclass
class Page:
    """Vectors with their distances to the page's pivot, or the pages below it.

    Each page below has a pivot, that pivot's distance to this page's, and a
    radius that covers its vectors.
    """

    start: int
    distances: np.ndarray
    pages: list[Page] = field(default_factory=list)
    pivots: np.ndarray | None = None
    above: np.ndarray | None = None
    radii: np.ndarray | None = None


def _largest(vectors: np.ndarray) -> float:
    return float(np.abs(vectors).max(initial=0))


def _exact_numbers(largest: float, queries: np.ndarray) -> type:
    """The number type with exact inner products: floating point, which is faster, up to 2 ** 53."""
    return np.float64 if largest * _largest(queries) * queries.shape[-1] < 2 ** 53 else np.int64


class MTree:
    """``rows`` tells vectors with one id apart."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, vectors: np.ndarray, seed: int = 3):
        self.largest = _largest(vectors)
        floats = vectors.astype(float)
        squares = (floats ** 2).sum(axis=1)
        self.longest = squares.max(initial=0.0)
        points = np.column_stack([floats, np.sqrt(self.longest - squares)])
        self.rng = np.random.default_rng(seed)
        self.root, order = None, []
        if len(ids):
            self.pivot = points.mean(axis=0)
            self.root = self._build(points, np.arange(len(ids)), self.pivot, 0, order)
        # Each page's vectors lie side by side.
        order = np.concatenate(order) if order else slice(0)
        self.ids, self.rows, self.vectors, self.floats = ids[order], rows[order], vectors[order], floats[order]

    def _build(self, points: np.ndarray, rows: np.ndarray, pivot: np.ndarray, start: int,
               order: list[np.ndarray]) -> Page:
        """The page of ``rows``, which come at ``start`` in the order that is gathered in ``order``."""
        page = Page(start, np.linalg.norm(points[rows] - pivot, axis=1))
        if len(rows) > PAGE and page.distances.max() > 0:
            pivots = points[self.rng.choice(rows, FANOUT, replace=False)]
            # All points are equally long, so the nearest pivot has the highest product.
            nearest = np.argmax(points[rows] @ pivots.T, axis=1)
            used = np.unique(nearest)
            if len(used) > 1:
                for i in used:
                    page.pages.append(self._build(points, rows[nearest == i], pivots[i], start, order))
                    start += len(page.pages[-1].distances)
                page.pivots = pivots[used]
                page.above = np.linalg.norm(page.pivots - pivot, axis=1)
                page.radii = np.array([p.distances.max() for p in page.pages])
                return page
        order.append(rows)
        return page

    def search(self, query: np.ndarray, k: int, own: int, least: float = -math.inf) -> list[tuple[int, int]]:
        """(score, id) of the k best vectors but row ``own`` that score at least ``least``; ties go to the smaller id."""
        if self.root is None:
            return []
        number = _exact_numbers(self.largest, query)
        vectors, asked = self.floats if number is np.float64 else self.vectors, query.astype(number)
        point = np.append(query.astype(float), 0.0)
        base = float(point @ point) + self.longest
        slack = 1e-6 * (1 + math.sqrt(base))
        reach = lambda score: math.sqrt(max(0.0, base - 2 * score)) + slack if score > -math.inf else math.inf
        best: list[tuple[int, int]] = []
        limit = reach(least)
        queue = [(0.0, 0, float(np.linalg.norm(point - self.pivot)), self.root)]
        order = 1
        while queue and queue[0][0] <= limit:
            _, _, distance, page = heapq.heappop(queue)
            if page.pages:
                # The stored distances first: they may save computing the real ones.
                near = np.flatnonzero(np.abs(distance - page.above) - page.radii <= limit)
                real = np.linalg.norm(page.pivots[near] - point, axis=1)
                for i, far, gap in zip(near, real.tolist(), (real - page.radii[near]).tolist()):
                    if gap <= limit:
                        heapq.heappush(queue, (max(0.0, gap), order, far, page.pages[i]))
                        order += 1
                continue
            near = np.abs(distance - page.distances) <= limit
            near = (slice(page.start, page.start + len(near)) if near.all()
                    else page.start + np.flatnonzero(near))
            scores = vectors[near] @ asked
            good = np.flatnonzero(scores >= least)
            found = zip(scores[good].tolist(), self.ids[near][good].tolist(), self.rows[near][good].tolist())
            best = sorted([*best, *((-int(s), i) for s, i, row in found if row != own)])[:k]
            if len(best) == k:
                least = max(least, -best[-1][0])
                limit = reach(least)
        return [(-s, i) for s, i in best]


def _first_bounds(rows: np.ndarray, queries: np.ndarray, probe_rows: np.ndarray, probes: np.ndarray, k: int) -> np.ndarray:
    """For each query, the k-th best score among the sampled vectors but its own: the result has none below."""
    if len(probe_rows) <= k:
        return np.full(len(rows), -math.inf)
    number = _exact_numbers(_largest(probes), queries)
    scores = (queries.astype(number) @ probes.astype(number).T).astype(float)
    scores[rows[:, None] == probe_rows] = -math.inf
    bounds = np.partition(scores, -k, axis=1)[:, -k]
    # Scores beyond 2 ** 53 were rounded.
    return bounds if number is np.float64 else bounds - np.abs(bounds) * 1e-12 - 1


def _matrix(values: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(values), width), dtype=np.int64)
    for row, v in zip(out, values):
        row[:len(v)] = v
    return out


def top_products(vectors: DataFrame, is_query: str, k: int = 5, id_col: str = "vec_id",
                 vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """(query_id, rank, id, score): for each query row, the ``k`` other rows with the highest inner product.

    Components count as floor(scale * x).  ``is_query`` is a SQL condition on
    the column id.  Ties go to the smaller id.  Rows without an id, with a null
    vector or with a component that is null or not finite take no part.  Rows
    with one id each count, as queries too.  Shorter vectors are filled up with zeros.
    """
    part = F.transform(F.col(vector_col), lambda x: F.floor(x.cast("double") * scale))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    data = kept(vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & ~F.exists(vector_col, bad))
                .select(F.col(id_col).cast("long").alias("id"), part.alias("v"),
                        F.monotonically_increasing_id().alias("row")), "vectors")
    n, queries, width = data.agg(F.count("*"), F.count_if(F.expr(is_query)), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    blocks, query_blocks = math.ceil(n / BLOCK_ROWS) or 1, math.ceil(queries / BLOCK_QUERIES) or 1
    probes = data.orderBy(F.xxhash64("id"), "id", "row").limit(PROBES).toPandas()
    probe_rows, probe_vectors = probes["row"].to_numpy(), _matrix(probes["v"], width)

    def search(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        tree, found = MTree(rows["id"].to_numpy(), rows["row"].to_numpy(), _matrix(rows["v"], width)), []
        queries = _matrix(asked["query"], width)
        bounds = _first_bounds(asked["query_row"].to_numpy(), queries, probe_rows, probe_vectors, k)
        for name, own, query, least in zip(asked["query_id"], asked["query_row"], queries, bounds.tolist()):
            found += [(name, own, i, s) for s, i in tree.search(query, k, own, least)]
        return pd.DataFrame(found, columns=["query_id", "query_row", "id", "score"]).astype("int64")

    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    block = lambda count: F.pmod(F.xxhash64("row"), F.lit(count)).cast("int")
    left = data.select("id", "row", "v", block(blocks).alias("block"), every(query_blocks).alias("queries"))
    # Columns of their own: Spark would take those of both sides for the same ones.
    right = data.where(is_query).select(F.col("id").alias("query_id"), F.col("row").alias("query_row"), F.col("v").alias("query"),
                                        every(blocks).alias("block"), block(query_blocks).alias("queries"))
    found = (left.groupBy("block", "queries").cogroup(right.groupBy("block", "queries"))
             .applyInPandas(search, "query_id long, query_row long, id long, score long"))
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def run_embedding_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches of every fiftieth embedding among all others."""
    found = top_products(read_table(spark, data_dir, "embeddings"), "id % 50 = 0")
    return found.withColumnRenamed("id", "vec_id")
