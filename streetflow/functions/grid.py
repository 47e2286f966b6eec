"""Street-grid geometry from node names: avenue order, travel direction and
grid distance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from streetflow.functions.lanes import avenue_of, street_of

# Avenues of the grid, west to east; streets are numbered south to north.
AVENUES_WEST_TO_EAST = ("12", "11", "10", "Elm", "Stonebridge", "Orchard", "Beacon", "Ashton")

EDGE_PATTERN = r"^([^_:]+_[0-9]+)to([^_:]+_[0-9]+)$"


def avenue_index(node: Column, avenues=AVENUES_WEST_TO_EAST) -> Column:
    """Position of the node's avenue from the west, from 1; NULL if unknown."""
    pos = F.array_position(F.array(*[F.lit(a) for a in avenues]), avenue_of(node))
    return F.when(pos > 0, pos)


def street_number(node: Column) -> Column:
    """The node's street as a number."""
    return street_of(node).try_cast("int")


def edge_from(edge: Column) -> Column:
    part = F.regexp_extract(edge, EDGE_PATTERN, 1)
    return F.when(part != "", part)


def edge_to(edge: Column) -> Column:
    part = F.regexp_extract(edge, EDGE_PATTERN, 2)
    return F.when(part != "", part)


def travel_direction(from_node: Column, to_node: Column, avenues=AVENUES_WEST_TO_EAST) -> Column:
    """'N', 'S', 'E' or 'W' for a step between two nodes of the grid."""
    fa, ta = avenue_index(from_node, avenues), avenue_index(to_node, avenues)
    fs, ts = street_number(from_node), street_number(to_node)
    return (F.when((fa == ta) & (ts > fs), "N").when((fa == ta) & (ts < fs), "S")
            .when((fs == ts) & (ta > fa), "E").when((fs == ts) & (ta < fa), "W"))


def grid_distance(a: Column, b: Column, avenues=AVENUES_WEST_TO_EAST) -> Column:
    """|delta avenue| + |delta street| between two nodes."""
    return (F.abs(avenue_index(a, avenues) - avenue_index(b, avenues))
            + F.abs(street_number(a) - street_number(b)))
