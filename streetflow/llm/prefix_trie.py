"""A trie of conversations that start with the same turns, built as a burst trie.

Containers hold the turns that conversations have after a common beginning.  A
container with too many is burst by the next turn, which makes that turn's nodes
and a container below each.  The rest are sorted and swept into nodes, each
inside one task.  What a node reports is then summed over its conversations,
so no conversation or node has to fit in a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetflow.functions.sizing import broadcast_if_small
from streetflow.llm.store import kept

# A container bursts above this many turns.  The bound doubles with each turn that
# its conversations share, up to the largest that a task sorts in memory.
BURST_TURNS, MOST_TURNS = 250, 1_000_000
PLACED = "conv long, depth long, first long, parent long, alone boolean"


@dataclass
class PrefixTrie:
    """``nodes`` has a row for each distinct beginning; ``ends`` says which conversations have no more turns there.

    A node is known by its depth and ``conv_id``, the smallest conversation that
    starts with its turns.
    """

    nodes: DataFrame
    ends: DataFrame


def number_turns(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """(conv_id, place, role, text) with places from 0 in the order of turns, null first.

    A null role or text is empty.  Turns with one number follow the order of role
    and text.  A conversation may be spread over many tasks.
    """
    rows = conversations.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                                F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    order = ["conv_id", "turn", "role"]
    # Rows come in one order over all partitions, so their numbers do, too.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = kept(rows.withColumn("start", F.substring("text", 1, 100)).repartitionByRange(parts, *order, "start")
                   .sortWithinPartitions(*order, "text").drop("start")
                   .withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "turns")
    pieces = ordered.groupBy("conv_id", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select("conv_id", "part", (F.col("first") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("start"))
    return ordered.join(starts, ["conv_id", "part"]).select("conv_id", (F.col("row") - F.col("start")).alias("place"), "role", "text")


def _left_after(turns: DataFrame) -> DataFrame:
    """Add ``left``: the bytes of each turn and all later ones of its conversation."""
    # Stretches of turns first, so that a long conversation is spread over tasks.
    stretch = turns.withColumn("stretch", F.floor((F.col("depth") - 1) / 1000))
    totals = stretch.groupBy("conv", "stretch").agg(F.sum("bytes").alias("n"))
    later = Window.partitionBy("conv").orderBy(F.desc("stretch")).rowsBetween(Window.unboundedPreceding, -1)
    after = totals.select("conv", "stretch", F.coalesce(F.sum("n").over(later), F.lit(0)).alias("after"))
    inside = Window.partitionBy("conv", "stretch").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    return (stretch.withColumn("left", F.sum("bytes").over(inside)).join(after, ["conv", "stretch"])
            .withColumn("left", F.col("left") + F.col("after")).drop("stretch", "after"))


def _sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Nodes of all containers; rows come sorted by container, conversation and depth."""
    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from batch.itertuples(index=False, name=None)

    for (head, above), members in groupby(rows(), key=lambda r: r[:2]):
        inside = sorted(([r[4:] for r in own], conv) for conv, own in groupby(members, key=lambda r: r[2]))
        placed, open_ = [[] for _ in inside], []
        # open_[d] is the first conversation that shares the current one's turns up to d.
        for i in range(len(inside) + 1):
            same = 0
            if 0 < i < len(inside):
                (a, _), (b, _) = inside[i - 1], inside[i]
                while same < len(a) and same < len(b) and a[same] == b[same]:
                    same += 1
            while len(open_) > same:
                start = open_.pop()
                smallest = min(conv for _, conv in inside[start:i])
                for own in placed[start:i]:
                    own.append((smallest, i - start == 1))
            if i < len(inside):
                open_ += [i] * (len(inside[i][0]) - same)
        found = []
        for (turns, conv), own in zip(inside, placed):
            parent = head
            for d, (first, alone) in enumerate(reversed(own), above + 1):
                found.append((conv, d, first, parent, alone))
                parent = first
        yield pd.DataFrame(found, columns=[c.split()[0] for c in PLACED.split(", ")])


def place_turns(turns: DataFrame, burst_turns: int = BURST_TURNS) -> DataFrame:
    """(conv, depth, first, parent, alone): the node of each turn of ``turns`` (conv, depth from 1, a, b).

    ``a`` and ``b`` identify a turn's content; no two conversations have all the
    same turns.  ``first`` and ``parent`` are the smallest conversations of the
    node and of the one above; ``alone`` tells that no other conversation is in it.
    """
    placed, settled, above = [], [], 0
    smallest = turns.agg(F.min("conv")).first()[0]
    open_ = turns.select(F.lit(smallest).cast("long").alias("head"), "conv", "depth", "a", "b")
    while True:
        size = min(burst_turns << min(above, 40), max(burst_turns, MOST_TURNS))
        full = kept(open_.groupBy("head").count().where(F.col("count") > size).select("head"), "trie")
        full = broadcast_if_small(full)
        settled.append(open_.join(full, "head", "left_anti").select("head", F.lit(above).cast("long").alias("above"), "conv", "depth", "a", "b"))
        burst = open_.join(full, "head", "left_semi")
        above += 1
        now = burst.where(F.col("depth") == above)
        nodes = now.groupBy("head", "a", "b").agg(F.min("conv").alias("first"), (F.count("*") == 1).alias("alone"))
        made = kept(now.join(nodes, ["head", "a", "b"]).select("conv", "depth", "first", F.col("head").alias("parent"), "alone"), "trie")
        if made.isEmpty():
            break
        placed.append(made)
        below = kept(burst.where(F.col("depth") > above).join(made.select("conv", "first", "alone"), "conv")
                     .select(F.col("first").alias("head"), "conv", "depth", "a", "b", "alone"), "trie")
        # What follows a conversation's own node needs no container.
        placed.append(below.where("alone").select("conv", "depth", F.col("conv").alias("first"), F.col("conv").alias("parent"), "alone"))
        open_ = below.where("not alone").drop("alone")
    swept = (reduce(DataFrame.union, settled).repartition("head", "above").sortWithinPartitions("head", "above", "conv", "depth")
             .mapInPandas(_sweep, PLACED))
    return reduce(DataFrame.union, [*placed, swept])


def build_trie(conversations: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
               role_col: str = "role", text_col: str = "text", burst_turns: int = BURST_TURNS) -> PrefixTrie:
    """The trie of all conversations.

    ``ids`` has the ids of conversations that may have no turns; they end at the
    root.  A node has the columns conv_id, depth, parent_conv_id (null for the root),
    n_convs, n_children, n_leaves (nodes without children from it down), saved_bytes
    (text bytes that need not be stored twice, from it down) and ending (the
    conversation in ``ends`` whose turns end here, or null).  ``ends`` has conv_id and
    ending.  Null texts and roles are empty, rows without a conversation id take no
    part, and an empty table has no nodes.  Turns are told apart by 128 bits of hash.
    """
    numbered = number_turns(conversations.where(F.col(id_col).isNotNull()), id_col, turn_col, role_col, text_col)
    turns = kept(numbered.select(F.col("conv_id").cast("long").alias("conv"), (F.col("place") + 1).alias("depth"),
                                 F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "text", "role").alias("b"),
                                 F.octet_length("text").cast("long").alias("bytes")), "turns")
    # Conversations with all the same turns are one from here on.
    content = turns.groupBy("conv").agg(F.count("*").alias("length"), F.bit_xor(F.xxhash64("depth", "a", "b")).alias("x"),
                                        F.bit_xor(F.xxhash64("b", "a", "depth")).alias("y"))
    if ids is not None:
        bare = ids.select(F.col(id_col).cast("long").alias("conv")).where("conv is not null").distinct().join(content, "conv", "left_anti")
        content = content.union(bare.selectExpr("conv", "0L", "0L", "0L"))
    content = kept(content, "conversations")
    same = ["length", "x", "y"]
    distinct = kept(content.groupBy(*same).agg(F.min("conv").alias("ending"), F.count("*").alias("copies")), "conversations")
    ends = content.join(distinct, same).select(F.col("conv").alias("conv_id"), "ending")
    n, smallest = distinct.agg(F.count("*"), F.min("ending")).first()
    own = distinct.select(F.col("ending").alias("conv"), "copies", "length")
    turns = kept(_left_after(turns.join(own, "conv")), "turns")
    alone = n == 1
    placed = (turns.selectExpr("conv", "depth", "conv AS first", "conv AS parent", "true AS alone") if alone
              else place_turns(turns, burst_turns))
    whole = turns.where("depth = 1").select("conv", "left")
    root = own.join(whole, "conv", "left").select(
        "conv", F.lit(0).cast("long").alias("depth"), F.lit(smallest).cast("long").alias("first"),
        F.lit(None).cast("long").alias("parent"), F.lit(alone).alias("alone"), "copies", "length", F.coalesce("left", F.lit(0)).alias("left"))
    rows = kept(placed.join(turns.select("conv", "depth", "copies", "length", "left"), ["conv", "depth"])
                .select(root.columns).union(root), "trie")
    # From the first node that a conversation names, it names all its nodes: their
    # bytes are stored once, for it.
    last = F.col("depth") == F.col("length")
    named = rows.groupBy("conv").agg(F.max(F.when(F.col("first") == F.col("conv"), F.col("left")).otherwise(0)).alias("stored"),
                                     F.max((last & F.col("alone")).cast("int")).alias("leaf"))
    members = rows.join(named, "conv").select(
        F.col("first").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), F.col("copies").alias("n_convs"),
        F.lit(0).alias("child"), "leaf", (F.col("copies") * F.col("left") - F.least("left", "stored")).alias("saved"),
        F.when(last, F.col("conv")).alias("ending"))
    children = rows.where("first = conv and depth > 0").select(
        F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(0).cast("long").alias("n_convs"), F.lit(1).alias("child"), F.lit(0).alias("leaf"), F.lit(0).cast("long").alias("saved"),
        F.lit(None).cast("long").alias("ending"))
    nodes = members.union(children).groupBy("conv_id", "depth").agg(
        F.max("parent_conv_id").alias("parent_conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("child").alias("n_children"),
        F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_bytes"), F.max("ending").alias("ending"))
    return PrefixTrie(nodes, ends)
