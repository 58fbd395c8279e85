"""Vehicle-state flags, speed band and compass direction of a single report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetscope.functions.geo import flag
from fleetscope.profile import Profile

# Compass sectors of 45 degrees after north, each (label, lower bound exclusive, upper bound inclusive).
SECTORS = (
    ("NE", 22.5, 67.5),
    ("E", 67.5, 112.5),
    ("SE", 112.5, 157.5),
    ("S", 157.5, 202.5),
    ("SW", 202.5, 247.5),
    ("W", 247.5, 292.5),
    ("NW", 292.5, 337.5),
)

# Speed bands by upper bound in km/h (inclusive); faster than the last bound is "very_fast".
SPEED_BANDS = ((3.0, "stationary"), (30.0, "slow"), (60.0, "moderate"), (90.0, "fast"))


def repair_speed(speed: Column, max_kmh: float = 150.0) -> Column:
    """NULL or negative gives 0; NaN or above the maximum gives the maximum."""
    return (
        F.when(speed.isNull(), F.lit(0.0))
        .when(F.isnan(speed), F.lit(max_kmh))
        .when(speed < 0, F.lit(0.0))
        .when(speed > max_kmh, F.lit(max_kmh))
        .otherwise(speed)
        .cast("double")
    )


def repair_heading(heading: Column) -> Column:
    return F.coalesce(heading, F.lit(0)).cast("int")


def is_hired(light: Column, engine: Column) -> Column:
    return flag((light == 0) & (engine == 1))


def is_searching(light: Column, engine: Column) -> Column:
    return flag((light == 1) & (engine == 1))


def is_idle(engine: Column) -> Column:
    return flag(engine == 0)


def is_moving(speed: Column, profile: Profile) -> Column:
    return flag(speed > profile.moving_above_kmh)


def is_stationary(speed: Column, profile: Profile) -> Column:
    return flag(speed <= profile.moving_above_kmh)


def speed_category(speed: Column) -> Column:
    expr = None
    for bound, label in SPEED_BANDS:
        expr = F.when(speed <= bound, label) if expr is None else expr.when(speed <= bound, label)
    return expr.otherwise("very_fast")


def cardinal_direction(heading: Column) -> Column:
    """N for 0-22.5 and 337.5-360; 45-degree sectors in between; an edge goes to the first listed; else N."""
    h = heading.cast("double")
    expr = F.when(h.between(0.0, 22.5) | h.between(337.5, 360.0), "N")
    for label, lo, hi in SECTORS:
        expr = expr.when((h > lo) & (h <= hi), label)
    return expr.otherwise("N")


def state_columns(df_cols: dict[str, Column], profile: Profile) -> dict[str, Column]:
    light, engine, speed = df_cols["for_hire_light"], df_cols["engine_acc"], df_cols["speed"]
    return {
        "is_hired": is_hired(light, engine),
        "is_searching_fare": is_searching(light, engine),
        "is_idle": is_idle(engine),
        "is_moving": is_moving(speed, profile),
        "is_stationary": is_stationary(speed, profile),
        "speed_category": speed_category(speed),
        "cardinal_direction": cardinal_direction(df_cols["heading"]),
    }
