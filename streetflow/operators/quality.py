"""Trace validation: rules, de-duplication and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VEHICLE_TYPES = ("Car1", "Car2", "Car3", "Bus", "DEFAULT_VEHTYPE")


def validate_trace(trace: DataFrame, types=VEHICLE_TYPES) -> DataFrame:
    """Every distinct trace row with a ``status``.

    'bad_lane' for a NULL lane, 'bad_type' for an unknown type, 'conflict' for
    a good row that loses to another good row at the same (id, time), else
    'ok'.  Ties are ranked with NULLs last.  The trace is shuffled once on (id, time); the de-duplication and
    the conflict ranking both run inside that partitioning.
    """
    distinct = trace.repartition("id", "time").distinct()
    rule = (F.when(F.col("lane").isNull(), "bad_lane")
            .when(~F.coalesce(F.col("type").isin(*types), F.lit(False)), "bad_type"))
    flagged = distinct.withColumn("_rule", rule)
    order = Window.partitionBy("id", "time", F.col("_rule").isNull()).orderBy(
        *[F.col(c).asc_nulls_last() for c in ("lane", "x", "y", "angle", "speed", "pos", "type", "slope")])
    ranked = flagged.withColumn("_rank", F.row_number().over(order))
    status = F.coalesce(F.col("_rule"), F.when(F.col("_rank") == 1, "ok").otherwise("conflict"))
    return ranked.withColumn("status", status).drop("_rule", "_rank")
