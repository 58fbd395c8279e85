"""Map layers whose detail follows the traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators.clean import metro_frame
from fleetscope.operators.features import add_vehicle_state
from fleetscope.profile import DEFAULT_PROFILE, Profile
from fleetscope.sources.feeds import raw_reports
from fleetscope.sources.storage import materialize


def activity_quarters(pings: DataFrame, profile: Profile = DEFAULT_PROFILE, most_pings: int = 1000, deepest: int = 12) -> DataFrame:
    """The metro box split into quarters again and again while a part holds more than ``most_pings`` pings.

    Pings are first counted by vehicle and smallest area, and everything after works on those counts: sums for every
    depth tell which areas are split, and each smallest area is then joined to the one unsplit area around it.
    """
    box, side = profile.metro_box, 1 << deepest
    high, wide = round(box.lat_max - box.lat_min, 9), round(box.lon_max - box.lon_min, 9)
    at_y = F.least(F.floor((F.col("lat") - box.lat_min) / high * side), F.lit(side - 1))
    at_x = F.least(F.floor((F.col("lon") - box.lon_min) / wide * side), F.lit(side - 1))
    visits = pings.groupBy(at_y.cast("int").alias("y"), at_x.cast("int").alias("x"), "_v").agg(F.count(F.lit(1)).alias("pings"), F.sum("is_hired").alias("hired"))
    visits = materialize(pings.sparkSession, visits, "vehicle-visits")

    depth = F.explode(F.sequence(F.lit(0), F.lit(deepest)))
    area = {"area_y": F.expr(f"shiftright(y, {deepest} - depth)"), "area_x": F.expr(f"shiftright(x, {deepest} - depth)")}
    smallest = visits.groupBy("y", "x").agg(F.sum("pings").alias("pings"))
    nested = materialize(pings.sparkSession, smallest.withColumn("depth", depth).withColumns(area), "nested-areas")
    whole = nested.groupBy("depth", "area_y", "area_x").agg(F.sum("pings").alias("held"))
    unsplit = whole.where((F.col("held") <= most_pings) | (F.col("depth") == deepest)).select("depth", "area_y", "area_x")
    # Areas within an unsplit one hold no more than it does, so the least depth is the unsplit area itself.
    own = nested.join(unsplit, ["depth", "area_y", "area_x"]).groupBy("y", "x").agg(F.min("depth").alias("depth"))
    found = visits.join(own, ["y", "x"]).withColumns(area).groupBy("depth", "area_y", "area_x").agg(
        F.sum("pings").alias("pings"), F.count_distinct("_v").alias("vehicles"), (F.sum("hired") / F.sum("pings")).alias("hired_share")
    )
    parts = F.pow(F.lit(2.0), F.col("depth"))
    return found.select(
        "depth",
        "area_y",
        "area_x",
        (box.lat_min + F.col("area_y") * high / parts).alias("south"),
        (box.lat_min + (F.col("area_y") + 1) * high / parts).alias("north"),
        (box.lon_min + F.col("area_x") * wide / parts).alias("west"),
        (box.lon_min + (F.col("area_x") + 1) * wide / parts).alias("east"),
        "pings",
        "vehicles",
        "hired_share",
    )


def adaptive_activity_map(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Activity by areas as small as streets where taxis crowd and wide in the outskirts."""
    return activity_quarters(add_vehicle_state(metro_frame(raw_reports(spark, path), profile), profile), profile)
