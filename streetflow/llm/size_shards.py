"""Shards of nearly equal size from sampled splitters.

Records are ordered by the hash of their text, so equal texts are neighbours.
A sample drawn in proportion to size gives splitters that cut this order into
many ranges of about the same weight; ranges that turn out too full are sampled
again and subdivided.  Running totals inside the ranges then place every record
in its shard.  Everything is built from SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streetflow.llm.store import kept, read_table

# Ranges hold about this many records at most; smaller tables have RANGES_PER_SHARD.
RANGE_ROWS = 250_000
RANGES_PER_SHARD = 16
SAMPLES_PER_RANGE = 16
MAX_ROUNDS = 5


def _range_of(key: Column, splitters: list[str]) -> Column:
    """How many splitters are at most ``key``: first by blocks of splitters, then inside the block."""
    if not splitters:
        return F.lit(0)
    block = math.isqrt(len(splitters)) + 1
    blocks = [splitters[i:i + block] for i in range(0, len(splitters), block)]
    up_to = lambda of: F.size(F.filter(of, lambda s: s <= key))
    first = up_to(F.array(*[F.lit(b[0]) for b in blocks]))
    inner = F.array(*[F.array(*[F.lit(s) for s in b]) for b in blocks])
    return F.when(first == 0, 0).otherwise((first - 1) * block + up_to(F.element_at(inner, F.greatest(first, F.lit(1)))))


def _quantiles(sample: list, parts: int) -> list[str]:
    """Keys that cut the (key, weight) rows into ``parts`` of about the same weight."""
    total, sum_, cuts = sum(w for _, w in sample), 0.0, []
    for key, weight in sorted(sample):
        if sum_ >= (len(cuts) + 1) * total / parts:
            cuts.append(key)
        sum_ += weight
    return cuts


def choose_splitters(rows: DataFrame, ranges: int) -> list[str]:
    """Splitters of ``rows`` (key, weight; weights sum to 1) into at least ``ranges`` ranges.

    No range but those of a single record weighs much more than twice its share.
    """
    draw = F.pmod(F.xxhash64(F.lit("draw"), "key"), F.lit(1 << 30)) / (1 << 30)

    def sample(of: DataFrame, least: float) -> list:
        """Records of at least the weight ``least``, and lighter ones in proportion to their weight."""
        return [tuple(r) for r in of.where(draw < F.col("weight") / least)
                .select("key", F.greatest("weight", F.lit(least))).collect()]

    splitters = _quantiles(sample(rows, 1 / (ranges * SAMPLES_PER_RANGE)), ranges)
    for _ in range(MAX_ROUNDS):
        placed = rows.withColumn("range", _range_of(F.col("key"), splitters))
        full = [r["range"] for r in placed.groupBy("range").agg(F.sum("weight").alias("weight"), F.count("*").alias("n"))
                .where((F.col("weight") > 2 / ranges) & (F.col("n") > 1)).collect()]
        if not full:
            break
        more = set(splitters)
        drawn = [(k, w, r) for r in full for k, w in sample(placed.where(F.col("range") == r),
                                                            1 / (ranges * SAMPLES_PER_RANGE))]
        for r in full:
            inside = [(k, w) for k, w, at in drawn if at == r]
            more.update(_quantiles(inside, 1 + math.ceil(ranges * sum(w for _, w in inside))))
        if len(more) == len(splitters):
            break
        splitters = sorted(more)
    return splitters


def shard_by_size(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every row.

    A row's size is the number of its text's UTF-8 bytes plus one; a null text
    has none.  Shards follow each other in the order of the text hash, and their
    sizes differ by about one document.  Slots count from 0 in each shard.
    Repeated rows each get a slot of their own.
    Equal texts are neighbours; a large group of them may go on in the next shard.
    """
    hex16 = lambda c: F.lpad(F.hex(c), 16, "0")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = kept(docs.select(
        F.col(id_col).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.concat(hex16(F.xxhash64(text)), hex16(F.xxhash64(F.col(id_col))),
                 hex16(F.monotonically_increasing_id())).alias("key")), "shards")
    n, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(1))).first()
    ranges = max(shards * RANGES_PER_SHARD, math.ceil(n / RANGE_ROWS))
    # Half by size and half by number, so that a range of tiny texts isn't long either.
    weight = F.col("size") / (2.0 * total) + 1 / (2.0 * max(n, 1))
    splitters = choose_splitters(rows.select("key", weight.alias("weight")), ranges) if n else []
    rows = rows.withColumn("range", _range_of(F.col("key"), splitters))
    # One row per range.
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
               .select("range", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                       F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before")))
    inside = Window.partitionBy("range").orderBy("key")
    upto = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) + F.col("bytes_before")
    placed = kept(rows.join(F.broadcast(offsets), "range").select(
        "id", "size", "text_crc32", F.floor((upto - F.col("size") / 2) * shards / total).cast("int").alias("shard"),
        (F.row_number().over(inside) - 1 + F.col("rows_before")).alias("place")), "shards")
    starts = placed.groupBy("shard").agg(F.min("place").alias("start"))
    return placed.join(F.broadcast(starts), "shard").select(
        "id", "size", "text_crc32", "shard", (F.col("place") - F.col("start")).cast("long").alias("slot"))


def run_document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, by the law of equal bytes."""
    placed = shard_by_size(read_table(spark, data_dir, "documents"), shards)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))
