"""Join-side sizing: broadcast a side only after checking it is small."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimension tables such as the road network hold hundreds to tens of thousands
# of rows; above this bound a side is joined by shuffling instead.
MAX_BROADCAST_ROWS = 200_000

# A task that sorts this many trace rows needs about 200 MB.
ROWS_PER_TASK = 1_000_000


def spread_by(df: DataFrame, *keys, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Partition by ``keys`` into more parts the more rows there are, so that a task's memory doesn't grow with them."""
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_per_task))
    return df.repartition(parts, *keys)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the side turns out to be large.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
