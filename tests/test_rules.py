"""Boundary cases of the scalar rules, checked one expression at a time on made-up values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetscope.functions.calendar import is_rush_hour, is_tourist_time, time_of_day, work_shift
from fleetscope.functions.geo import grid_cell_id, grid_snap
from fleetscope.functions.state import cardinal_direction, is_hired, is_idle, is_searching, repair_speed, speed_category
from fleetscope.functions.timeparse import epoch_to_ntz, raw_time_to_epoch_seconds
from fleetscope.profile import DEFAULT_PROFILE
from pyspark.sql.types import LongType, StringType


def values(spark, data, schema, expr):
    df = spark.createDataFrame([(v,) for v in data], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_time_forms_parse_to_the_same_local_time(spark):
    def local(c, t):
        return epoch_to_ntz(raw_time_to_epoch_seconds(c, t) + 7 * 3600)

    want = dt.datetime(2023, 1, 1, 7, 0, 0)
    assert values(spark, [1672531200, 1672531200999], "x bigint", lambda c: local(c, LongType())) == [want, want]
    text = ["1672531200", "2023-01-01 00:00:00", " 2023-01-01T00:00:00.250Z", "junk", "", "2024-02-30 25:61:00"]
    assert values(spark, text, "x string", lambda c: local(c, StringType())) == [want, want, want, None, None, None]


def test_millisecond_threshold(spark):
    got = values(spark, [9999999999, 10000000000], "x bigint", lambda c: epoch_to_ntz(raw_time_to_epoch_seconds(c, LongType())))
    assert got == [dt.datetime(2286, 11, 20, 17, 46, 39), dt.datetime(1970, 4, 26, 17, 46, 40)]


def test_speed_repair(spark):
    got = values(spark, [None, -1.0, 0.0, 150.0, 151.0, float("nan")], "x double", repair_speed)
    assert got == [0.0, 0.0, 0.0, 150.0, 150.0, 150.0]


def test_time_of_day_shift_and_rush(spark):
    hours = [4, 5, 11, 12, 16, 17, 20, 21]
    assert values(spark, hours, "x int", time_of_day) == [
        "night", "morning", "morning", "afternoon", "afternoon", "evening", "evening", "night"
    ]
    assert values(spark, [5, 6, 17, 18], "x int", work_shift) == ["night_shift", "day_shift", "day_shift", "night_shift"]
    assert values(spark, [6, 7, 9, 10, 16, 17, 19, 20], "x int", is_rush_hour) == [0, 1, 1, 0, 0, 1, 1, 0]


def test_tourist_time(spark):
    df = spark.createDataFrame([(1, 9), (1, 10), (1, 16), (1, 17), (0, 3)], "d int, h int")
    assert [r[0] for r in df.select(is_tourist_time(F.col("d"), F.col("h"))).collect()] == [0, 1, 1, 0, 1]


def test_state_flags_with_nulls(spark):
    pairs = [(lt, en) for lt in (0, 1, None) for en in (0, 1, None)]
    df = spark.createDataFrame(pairs, "l int, e int")
    rows = df.select(is_hired(F.col("l"), F.col("e")), is_searching(F.col("l"), F.col("e")), is_idle(F.col("e"))).collect()
    for (lt, en), (h, s, i) in zip(pairs, rows):
        assert h == int(lt == 0 and en == 1)
        assert s == int(lt == 1 and en == 1)
        assert i == int(en == 0)


def test_speed_bands(spark):
    got = values(spark, [3.0, 3.1, 30.0, 30.1, 60.0, 60.1, 90.0, 90.1], "x double", speed_category)
    assert got == ["stationary", "slow", "slow", "moderate", "moderate", "fast", "fast", "very_fast"]


def test_cardinal_direction_edges(spark):
    got = values(spark, [22.0, 22.5, 23.0, 67.5, 337.0, 337.5, 360.0, -1.0, 400.0], "x double", cardinal_direction)
    assert got == ["N", "N", "NE", "NE", "NW", "N", "N", "N", "N"]


def test_grid_cell_text(spark):
    df = spark.createDataFrame([(13.7563, 100.5018), (13.7, 100.0)], "lat double, lon double")
    cells = df.select(grid_cell_id(grid_snap(F.col("lat")), grid_snap(F.col("lon")))).collect()
    assert [c[0] for c in cells] == ["13.76_100.5", "13.7_100.0"]
