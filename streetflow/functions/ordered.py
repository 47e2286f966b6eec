"""Running totals in a global order without a single-partition window.

Rows are range-partitioned on the order key; each partition's totals (one row
per partition) are summed into offsets, which are broadcast back and added to
the running totals inside each partition.  The partitioned rows are
checkpointed first: a second pass over the plan would sample its own range
boundaries, and the offsets would belong to other partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streetflow.session import work_dir


def cumulative_sums(df: DataFrame, order_col: str, sum_cols: list[str], descending: bool = False,
                    partitions: int | None = None, suffix: str = "_cum") -> DataFrame:
    """Add ``<col><suffix>``: the inclusive running sum of each ``sum_col``
    over rows ordered by ``order_col`` (unique per row)."""
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.col(order_col).desc() if descending else F.col(order_col).asc()
    work_dir(spark)
    ranged = df.repartitionByRange(parts, key).withColumn("_part", F.spark_partition_id()).checkpoint()
    totals = ranged.groupBy("_part").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0))
                                        .alias(f"_o_{c}") for c in sum_cols])
    inside = Window.partitionBy("_part").orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    # One offset row per range partition.
    return (ranged.join(F.broadcast(offsets), "_part")
            .select(*df.columns, *[(F.sum(c).over(inside) + F.col(f"_o_{c}")).alias(c + suffix)
                                   for c in sum_cols]))
