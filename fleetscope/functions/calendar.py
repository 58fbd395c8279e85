"""Local calendar and time-of-day labels, all from the local wall-clock ``TIMESTAMP_NTZ``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetscope.functions.geo import flag

RUSH_HOURS = (7, 8, 9, 17, 18, 19)


def day_of_week(ts: Column) -> Column:
    """0 = Sunday to 6 = Saturday."""
    return (F.dayofweek(ts) - 1).cast("int")


def day_name(ts: Column) -> Column:
    return F.date_format(ts, "EEEE")


def time_of_day(hour: Column) -> Column:
    return (
        F.when(hour.between(5, 11), "morning")
        .when(hour.between(12, 16), "afternoon")
        .when(hour.between(17, 20), "evening")
        .otherwise("night")
    )


def work_shift(hour: Column) -> Column:
    return F.when(hour.between(6, 17), "day_shift").otherwise("night_shift")


def is_weekend(dow: Column) -> Column:
    return flag(dow.isin(0, 6))


def is_rush_hour(hour: Column) -> Column:
    return flag(hour.isin(*RUSH_HOURS))


def is_tourist_time(dow: Column, hour: Column) -> Column:
    return flag(dow.isin(0, 6) | (dow.between(1, 5) & hour.between(10, 16)))


def calendar_columns(ts: Column) -> dict[str, Column]:
    hour = F.hour(ts).cast("int")
    dow = day_of_week(ts)
    return {
        "hour": hour,
        "day_of_week": dow,
        "day_name": day_name(ts),
        "is_weekend": is_weekend(dow),
        "time_of_day": time_of_day(hour),
        "day_night_shift": work_shift(hour),
        "is_rush_hour": is_rush_hour(hour),
        "is_tourist_time": is_tourist_time(dow, hour),
    }
