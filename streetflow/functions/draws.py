"""Repeatable pseudo-random draws.

A draw is a pure function of a seed, a purpose and the row's key, so reruns,
retried tasks and repartitioned inputs always make the same choice.  Each
purpose gets its own stream, so two draws over the same rows are independent.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2 ** 53)


def uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A value in [0, 1) that depends only on (seed, purpose, keys)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *keys)
    return F.shiftrightunsigned(h, 11).cast("double") / _TWO_POW_53


def integer_between(seed: int, purpose: str, low: int, high: int, *keys: Column) -> Column:
    """An integer in [low, high], uniform and repeatable."""
    return (F.floor(uniform(seed, purpose, *keys) * (high - low + 1)) + low).cast("int")


# Larger means are drawn as a sum of parts with at most this mean.
POISSON_PART = 20.0


def poisson(seed: int, purpose: str, mean: Column, *keys: Column) -> Column:
    """A Poisson number with the given mean, by its inverse distribution; 0 for a null or negative mean."""
    parts = F.ceil(mean / POISSON_PART).cast("int")
    part = mean / parts

    def drawn(i: Column) -> Column:
        u = uniform(seed, purpose, i, *keys)
        start = F.struct(F.exp(-part).alias("p"), F.exp(-part).alias("below"), F.lit(0).alias("n"))
        # Beyond 100, less than 1e-30 is left.
        step = lambda at, k: F.struct((at["p"] * part / k).alias("p"), (at["below"] + at["p"] * part / k).alias("below"),
                                      (at["n"] + (u >= at["below"]).cast("int")).alias("n"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(100)), start, step, lambda at: at["n"])

    total = F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda sum_, i: sum_ + drawn(i))
    return F.when(mean > 0, total).otherwise(0)
