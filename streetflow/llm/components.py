"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streetflow.llm.store import kept


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest neighbour.

    The minimum is aggregated before it is joined back, so a node with very
    many neighbours is spread over tasks.
    """
    near = links.union(links.select("b", "a")) if large else links
    least = near.groupBy(F.col("a").alias("__a")).agg(F.min("b").alias("__low"))
    joined = near.join(least, F.col("a") == F.col("__a"))
    if large:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.least("__low", "__a").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("__low").alias("b")).union(
            least.select(F.col("__a").alias("a"), F.col("__low").alias("b")))
    return out.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (two columns of long ids) that isn't its component's root.

    The root is the smallest id of a component.  Large-star and small-star
    rounds take turns until the links don't change; the number of rounds grows
    with the logarithm of the number of nodes, and each round's links are
    written to shared storage.
    """
    a, b = links.columns
    now = kept(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "links")
    state = None
    while True:
        seen = tuple(now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if seen == state or not seen[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
        now = kept(_star(_star(now, large=True), large=False), "links")
