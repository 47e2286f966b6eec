"""Matching positions to road segments by place and heading alone.

The plane is cut into ever smaller squares.  A square keeps only the roads that
can be nearest to some point in it, out of those its larger square has kept, so
each position is compared with a handful of roads however large the network is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streetflow.functions.sizing import broadcast_if_small
from streetflow.session import work_dir

# Sides of the squares in metres, from large to small; each divides the one before.
# The last is narrower than a city block, so that most of its squares keep one or two roads.
SQUARES = (6400, 800, 100, 25)
# So many of the last squares are broadcast at most, each with its few roads.
MAX_SQUARES = 60_000
MAX_TURN = 60
LINE = ["ax", "ay", "dx", "dy", "square"]


def edge_lines(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Known edges as straight lines (edge, ax, ay, bx, by) with their heading in degrees from north."""
    end = lambda side, p: broadcast_if_small(nodes.select(F.col("id").alias(side), F.col("x").alias(f"{p}x"),
                                                          F.col("y").alias(f"{p}y")))
    heading = F.pmod(F.round(F.degrees(F.atan2(F.col("bx") - F.col("ax"), F.col("by") - F.col("ay"))), 9), F.lit(360.0))
    return (edges.dropDuplicates(["id"]).join(end("from", "a"), "from").join(end("to", "b"), "to")
            .select(F.col("id").alias("edge"), "ax", "ay", "bx", "by", heading.alias("heading")))


def distance_to_line(x: Column, y: Column, ax: Column, ay: Column, dx: Column, dy: Column, square: Column) -> Column:
    """Least distance from a point to any point of the line from a to a + d, its ends included.

    ``square`` is the line's squared length; it comes with the line, as this runs for every row and road.
    """
    along = F.when(square > 0, ((x - ax) * dx + (y - ay) * dy) / square).otherwise(0.0)
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    return F.sqrt(F.pow(x - ax - along * dx, 2) + F.pow(y - ay - along * dy, 2))


def _square(c: str, size: int) -> Column:
    return F.floor(F.col(c) / size).cast("long")


def roads_by_square(seen: DataFrame, lines: DataFrame, squares: tuple[int, ...] = SQUARES,
                    max_turn: float = MAX_TURN) -> DataFrame:
    """The roads that can be nearest to a point in each of the smallest squares, for each angle seen there.

    ``seen`` has the smallest squares (sx, sy) and their angles.
    """
    smallest = squares[-1]
    turn = F.abs(F.pmod(F.col("heading") - F.col("angle") + 180, F.lit(360.0)) - 180)
    # The headings in use times the roads: at most 360 whole degrees.
    roads = (seen.select("angle").distinct().join(broadcast_if_small(lines), turn < max_turn)
             .withColumns({"dx": F.col("bx") - F.col("ax"), "dy": F.col("by") - F.col("ay")})
             .withColumn("square", F.col("dx") * F.col("dx") + F.col("dy") * F.col("dy"))
             .groupBy("angle").agg(F.collect_list(F.struct("edge", *LINE)).alias("roads")))
    on, above = ["angle"], []
    for size in squares:
        place = [F.floor(F.col(c) / (size // smallest)).cast("long").alias(f"{c}{size}") for c in ("sx", "sy")]
        found = seen.select("angle", *place, *above).distinct().join(roads, on)
        x, y = [(F.col(f"{c}{size}") + 0.5) * size for c in ("sx", "sy")]
        far = F.transform("roads", lambda r: distance_to_line(x, y, *[r[c] for c in LINE]))
        # From the square's middle, no distance changes by more than half its diagonal.
        limit = F.array_min("far") + size * 2 ** 0.5 + 0.02
        on, above = ["angle", f"sx{size}", f"sy{size}"], place
        roads = (found.withColumn("far", far).withColumn("limit", limit)
                 .select(*on, F.filter("roads", lambda r, i: F.get("far", i) <= F.col("limit")).alias("roads")))
    return roads


def nearest_roads(trace: DataFrame, edges: DataFrame, nodes: DataFrame, squares: tuple[int, ...] = SQUARES,
                  max_turn: float = MAX_TURN) -> DataFrame:
    """Add ``edge`` and ``distance``: the nearest road that runs within ``max_turn`` degrees of each row's angle.

    Distances are rounded to centimetres; ties go to the smaller edge id.  A row
    without such a road, or without a place or an angle, has nulls.
    """
    work_dir(trace.sparkSession)
    smallest = squares[-1]
    seen = (trace.select(_square("x", smallest).alias("sx"), _square("y", smallest).alias("sy"), "angle")
            .where("sx is not null and sy is not null and angle is not null").distinct().checkpoint())
    roads = roads_by_square(seen, edge_lines(edges, nodes), squares, max_turn)
    on = ["angle", f"sx{smallest}", f"sy{smallest}"]
    near = F.transform("roads", lambda r: F.struct(
        F.round(distance_to_line(F.col("x"), F.col("y"), *[r[c] for c in LINE]), 2).alias("distance"),
        r["edge"].alias("edge")))
    return (trace.withColumns({on[1]: _square("x", smallest), on[2]: _square("y", smallest)})
            .join(broadcast_if_small(roads, MAX_SQUARES), on, "left").withColumn("_near", F.array_min(near))
            .withColumns({"edge": F.col("_near.edge"), "distance": F.col("_near.distance")})
            .drop("_near", "roads", on[1], on[2]))
