"""Integer clock arithmetic on simulation seconds (no time zone involved)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY
INTERVAL_SECONDS = 900


def day_of(t: Column) -> Column:
    """Day number of second ``t``."""
    return F.floor(t / SECONDS_PER_DAY).cast("int")


def second_of_day(t: Column) -> Column:
    """Second within the day."""
    return F.pmod(t, F.lit(SECONDS_PER_DAY)).cast("int")


def hour_of(t: Column) -> Column:
    """Hour of the day of second ``t``."""
    return F.floor(F.pmod(t, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def minute_of(t: Column) -> Column:
    """Minute of the hour of second ``t``."""
    return F.floor(F.pmod(t, F.lit(3600)) / 60).cast("int")


def interval_of(t: Column, delta: int = INTERVAL_SECONDS) -> Column:
    """Tumbling interval number: ``t div delta``."""
    return F.floor(t / delta).cast("long")


def interval_calendar(interval: Column, delta: int = INTERVAL_SECONDS) -> dict:
    """Week, weekday, hour and minute of an interval's last second."""
    last = interval * delta + (delta - 1)
    return {
        "week": F.floor(last / SECONDS_PER_WEEK).cast("int"),
        "day_of_week": F.floor(F.pmod(last, F.lit(SECONDS_PER_WEEK)) / SECONDS_PER_DAY).cast("int"),
        "hour_of_day": F.floor(F.pmod(last, F.lit(SECONDS_PER_DAY)) / 3600).cast("int"),
        "minute_of_hour": F.floor(F.pmod(last, F.lit(3600)) / 60).cast("int"),
    }


def daily_cycle(hour: Column, minute: Column) -> dict:
    """Minute of the day and ``-sin(2*pi*minute_of_day/1440)``."""
    minute_of_day = (hour * 60 + minute).cast("int")
    return {
        "minute_of_day": minute_of_day,
        "time_of_day_sin": -F.sin(2 * F.pi() * minute_of_day / 1440.0),
    }
