"""Small made-up raw feeds for rule tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetscope.sources.feeds import union_feeds

PINGS_SCHEMA = (
    "vehicle_id string, timestamp bigint, lat double, lon double, speed double, heading int, "
    "for_hire_light int, engine_acc int, gpsvalid int, date string, file_id bigint"
)


def raw_pings(spark: SparkSession, rows: list[tuple], date: str = "2023-01-31") -> DataFrame:
    """Rows of (vehicle_id, timestamp, lat, lon, speed, heading, light, engine, gpsvalid) as the first feed."""
    full = [r + (date, 1) for r in rows]
    return union_feeds({"pings": spark.createDataFrame(full, PINGS_SCHEMA)})
