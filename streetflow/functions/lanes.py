"""Lane and node-name expressions.

A lane is ``<edge>_<n>``; an edge is ``<from>to<to>``; a node is
``<avenue>_<street>``.  Lanes inside junctions start with ``:`` and match no
edge.  Avenue names may themselves contain ``to`` (for example Stonebridge), so
lanes are split with an anchored pattern rather than on the substring.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# <avenue>_<street>to<avenue>_<street>_<lane index>; names hold no '_' or ':'.
LANE_PATTERN = r"^([^_:]+_[0-9]+)to([^_:]+_[0-9]+)_([0-9]+)$"


def edge_of_lane(lane: Column) -> Column:
    """The lane without its final ``_<digits>``; NULL for a NULL lane.

    Equal to removing the pattern ``_[0-9]+$``, written with plain string
    functions because this runs on every trace row.
    """
    suffix = F.substring_index(lane, "_", -1)
    digits_only = (F.length(suffix) > 0) & (F.translate(suffix, "0123456789", "") == "")
    head = F.substring(lane, F.lit(1), F.length(lane) - F.length(suffix) - 1)
    return F.when((F.instr(lane, "_") > 0) & digits_only, head).otherwise(lane)


def _lane_part(lane: Column, group: int) -> Column:
    part = F.regexp_extract(lane, LANE_PATTERN, group)
    return F.when(part != "", part)


def lane_from_node(lane: Column) -> Column:
    """From-node of a lane; NULL for junction lanes and NULL lanes."""
    return _lane_part(lane, 1)


def lane_to_node(lane: Column) -> Column:
    """To-node of a lane; NULL for junction lanes and NULL lanes."""
    return _lane_part(lane, 2)


def is_junction_lane(lane: Column) -> Column:
    """True for lanes inside a junction (they start with ':')."""
    return lane.startswith(":")


def avenue_of(node: Column) -> Column:
    """Avenue part of a node id (before the first '_')."""
    return F.substring_index(node, "_", 1)


def street_of(node: Column) -> Column:
    """Street part of a node id (after the first '_')."""
    return F.regexp_extract(node, r"^[^_]*_(.*)$", 1)
