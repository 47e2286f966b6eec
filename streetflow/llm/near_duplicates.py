"""Near-duplicate documents by SimHash and the generalised pigeonhole principle.

Bits of the fingerprints are put into partitions, correlated bits together.
Two fingerprints within the maximum distance must be closer than its threshold
in some partition if the thresholds add up to the distance less the number of
other partitions.  A dynamic program picks the thresholds with the fewest
expected candidates; fingerprints that agree in a partition up to its threshold
are then compared in full.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streetflow.llm.components import connected_components
from streetflow.llm.store import kept, read_table

BITS = 64
SEED = 42
CHUNK = 1 << 16
# Fingerprints with the same bits in a partition that are still compared pair by pair.
MAX_BUCKET = 16


def simhash(text: str | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of a text's word shingles, as a signed number; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED)
                           for a, b in zip(starts[at:at + CHUNK], ends[at:at + CHUNK])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text_col: str = "text", shingle: int = 3, into: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each whole text; null and empty texts have 0."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn(into, of(F.col(text_col)))


def bit_statistics(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have both bits i and j set, over all of them."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch["fp"].to_numpy(dtype="<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
        yield pd.DataFrame({"pair": np.arange(BITS * BITS), "n": both.ravel().astype(np.int64)})

    summed = prints.select("fp").mapInPandas(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    both = np.zeros(BITS * BITS)
    for row in summed.collect():
        both[row["pair"]] = row["n"]
    return both.reshape(BITS, BITS)


def group_bits(both: np.ndarray, total: int, partitions: int) -> list[list[int]]:
    """Share out the bits so that each partition holds bits that correlate."""
    share = np.diag(both) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    alike = np.abs((both / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread))
    left, groups = set(range(BITS)), []
    for k in range(partitions):
        size = len(left) // (partitions - k)
        # Start with the most varied bit that is left.
        group = [max(left, key=lambda b: (spread[b], -b))]
        left.discard(group[0])
        while len(group) < size:
            nearest = max(left, key=lambda b: (alike[b, group].mean(), -b))
            group.append(nearest)
            left.discard(nearest)
        groups.append(sorted(group))
    return groups


def allot_thresholds(costs: list[list[float]], total: int) -> list[int]:
    """Thresholds from -1 (unused) up, with sum ``total`` and the least summed cost.

    ``costs[i][t]`` is the expected number of lookups and candidates of partition i at threshold t.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for cost in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (sum_, chosen) in best.items():
            for t in range(-1, len(cost)):
                option = (sum_ + (cost[t] if t >= 0 else 0.0), [*chosen, t])
                if used + t not in step or option < step[used + t]:
                    step[used + t] = option
        best = step
    return best[total][1]


def _part(fp: Column, bits: list[int]) -> Column:
    mask = sum(1 << b for b in bits)
    return fp.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask))


def _flips(bits: list[int], most: int) -> Column:
    """An array of the masks that flip up to ``most`` of ``bits``."""
    masks = [sum(1 << b for b in some) for n in range(most + 1) for some in combinations(bits, n)]
    return F.array(*[F.lit(m - (1 << 64) if m >> 63 else m).cast("long") for m in masks])


def plan_partitions(prints: DataFrame, max_distance: int, partitions: int | None = None
                    ) -> list[tuple[list[int], int]]:
    """(bits, threshold) of each partition in use, from statistics of all fingerprints."""
    partitions = partitions or max_distance + 1
    total = prints.count()
    both = bit_statistics(prints)
    groups = group_bits(both, total, partitions)
    share = np.diag(both) / max(total, 1)
    differ = np.clip(2 * share * (1 - share), 0, 0.5)
    costs = []
    for bits in groups:
        # A full bucket costs a row for each value near its fingerprints, not for each pair.
        n = F.col("count").cast("double")
        same = prints.groupBy(_part(F.col("fp"), bits).alias("v")).count().agg(
            F.sum(n * F.least(n, F.lit(BITS + 1)))).first()[0] or 0.0
        # From pairs that agree to pairs that differ in up to t bits: sums over sets of t bits.
        sets = [1.0] + [0.0] * max_distance
        for b in bits:
            for t in range(max_distance, 0, -1):
                sets[t] += sets[t - 1] * differ[b] / (1 - differ[b])
        # Each fingerprint is looked up once for every way to flip up to t bits.
        probes = [total * sum(math.comb(len(bits), i) for i in range(t + 1)) for t in range(max_distance + 1)]
        costs.append([same * sum(sets[:t + 1]) + probes[t] for t in range(max_distance + 1)])
    chosen = allot_thresholds(costs, max_distance - partitions + 1)
    return [(bits, t) for bits, t in zip(groups, chosen) if t >= 0]


def similar_fingerprints(prints: DataFrame, max_distance: int = 2, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Links (a, b) that connect all fingerprints ``fp`` within ``max_distance`` bits, directly or in steps.

    ``prints`` has distinct fingerprints.  In a bucket of up to ``max_bucket``
    fingerprints every pair is compared.  Fingerprints that meet in fuller
    buckets are linked without pairs: each is put under all values within half
    the distance (for an odd one, half rounded down or up), and those that share
    a value are within the distance.
    """
    probes = None
    for i, (bits, t) in enumerate(plan_partitions(prints, max_distance)):
        rows = prints.select("fp", F.lit(i).alias("part"), F.explode(_flips(bits, t)).alias("flip"),
                             _part(F.col("fp"), bits).alias("own_value"))
        rows = rows.select("fp", "part", F.col("own_value").bitwiseXOR(F.col("flip")).alias("value"),
                           (F.col("flip") == 0).alias("own"))
        probes = rows if probes is None else probes.union(rows)
    full = (probes.where("own").groupBy("part", "value").count()
            .where(F.col("count") > max_bucket).select("part", "value", F.lit(True).alias("full")))
    probes = kept(probes.join(full, ["part", "value"], "left"), "probes")
    own, probe = probes.where("own and full is null"), probes.where("full is null")
    pairs = (own.select("part", "value", F.col("fp").alias("a"))
             .join(probe.select("part", "value", F.col("fp").alias("b")), ["part", "value"])
             .where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
             .select("a", "b"))
    crowded = probes.where("full").select("fp").distinct()
    around = lambda reach: crowded.select(
        "fp", F.explode(_flips(list(range(BITS)), reach)).alias("flip")).select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("hub"))
    near, far = around(max_distance // 2), around(max_distance - max_distance // 2)
    shared = near.groupBy("hub").agg(F.min("fp").alias("low"), F.max("fp").alias("high"))
    if max_distance % 2 == 0:
        shared = shared.where("low < high")
    return pairs.union(far.join(shared, "hub").where("fp != low").select("fp", "low"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                     max_distance: int = 2) -> DataFrame:
    """(id, copy, fingerprint, group, component) for each row.

    ``component`` is the smallest id that chains of similar texts lead to, ``group``
    a fingerprint that names those texts, and ``copy`` the hash of the row's text.

    Texts are linked if their fingerprints differ in at most ``max_distance``
    bits.  Exact copies share a fingerprint and are compared once.  Rows without
    an id get the component of their text, which is null if no row of it has one.
    """
    prints = kept(fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text",
                               shingle, "fp").select("id", F.xxhash64("text").alias("copy"), "fp"), "fingerprints")
    distinct = kept(prints.groupBy("fp").agg(F.min("id").alias("first")), "fingerprints")
    roots = connected_components(similar_fingerprints(distinct.select("fp"), max_distance))
    rooted = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "first", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component"))
    component = rooted.join(smallest, "root").select("fp", F.col("root").alias("group"), "component")
    return prints.join(component, "fp").select("id", "copy", F.col("fp").alias("fingerprint"), "group", "component")


def run_document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = duplicate_groups(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, once, with its columns as they were.

    A row without an id stays only if no row of its group has one.  Different
    texts that share an id are told apart by their text.
    """
    first = F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "copy")).alias("first")
    firsts = duplicate_groups(docs).groupBy("group").agg(first).select(
        F.col("first.id").alias("__id"), F.col("first.copy").alias("__first"))
    keyed = docs.withColumn("__copy", F.xxhash64("text"))
    same_text = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__copy") == F.col("__first"))
    return keyed.join(firsts, same_text, "left_semi").dropDuplicates(["doc_id", "__copy"]).drop("__copy")
