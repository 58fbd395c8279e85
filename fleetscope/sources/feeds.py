"""Raw ping feeds: loading, column alignment by name and the folder rules.

A feed is a DataFrame of raw reports with at least ``date`` (the ``date=`` folder the row was read from) and ``file_id``
or ``file_path`` (the file it came from). Feeds with drifted schemas (other column order, time as text, missing
``gpsvalid``) are aligned by column name onto one standard shape before they are unioned, and the time is parsed per
feed with the rule for that feed's type, so no value is ever coerced through a widened union type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.timeparse import raw_time_text, raw_time_to_epoch_seconds
from fleetscope.profile import Profile

CORE_COLUMNS = (
    "vehicle_id",
    "timestamp",
    "lat",
    "lon",
    "speed",
    "heading",
    "for_hire_light",
    "engine_acc",
    "gpsvalid",
)

CORE_TYPES = {
    "vehicle_id": "string",
    "lat": "double",
    "lon": "double",
    "speed": "double",
    "heading": "int",
    "for_hire_light": "int",
    "engine_acc": "int",
    "gpsvalid": "int",
}

DATE_NAME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

FEED_TABLES = ("pings", "pings_fw2")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_feeds(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Both raw feeds as named DataFrames."""
    return {name: read_table(spark, base, name) for name in FEED_TABLES}


def folder_date(folder: Column) -> Column:
    """The folder name as a DATE when it is a real calendar date written YYYY-MM-DD, else NULL."""
    return F.when(folder.rlike(DATE_NAME_RE), F.try_to_date(folder, "yyyy-MM-dd"))


def folder_is_valid(folder: Column, profile: Profile) -> Column:
    """True for a real YYYY-MM-DD date on or after the profile's minimum date; never NULL."""
    d = folder_date(folder)
    return F.coalesce(d >= F.lit(profile.min_date).cast("date"), F.lit(False))


def standardize_feed(df: DataFrame, source: str) -> DataFrame:
    """Align one feed by column name onto the standard raw shape.

    Output: source, file_id, date, vehicle_id, timestamp_text, epoch_s (UTC epoch seconds or NULL), lat, lon, speed,
    heading, for_hire_light, engine_acc, gpsvalid (and file_path when the feed has it), all other columns dropped.
    A missing core column is NULL.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}

    def col_or_null(name: str) -> Column:
        if name in fields:
            return F.col(name).cast(CORE_TYPES[name])
        return F.lit(None).cast(CORE_TYPES[name])

    if "timestamp" in fields:
        dtype = fields["timestamp"]
        epoch = raw_time_to_epoch_seconds(F.col("timestamp"), dtype)
        text = raw_time_text(F.col("timestamp"), dtype)
    else:
        epoch = F.lit(None).cast("bigint")
        text = F.lit(None).cast("string")
    file_col = F.col("file_id").cast("bigint") if "file_id" in fields else F.lit(None).cast("bigint")
    return df.select(
        F.lit(source).alias("source"),
        file_col.alias("file_id"),
        F.col("date").cast("string").alias("date"),
        col_or_null("vehicle_id").alias("vehicle_id"),
        text.alias("timestamp_text"),
        epoch.alias("epoch_s"),
        *[col_or_null(c).alias(c) for c in CORE_COLUMNS if c not in ("vehicle_id", "timestamp")],
        *([F.col("file_path")] if "file_path" in fields else []),
    )


def union_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """UNION ALL of the standardized feeds, by name."""
    frames = [standardize_feed(df, name) for name, df in feeds.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def raw_reports(spark: SparkSession, base: str) -> DataFrame:
    """Every raw row of both feeds in the standard shape, repeated rows included."""
    return union_feeds(read_feeds(spark, base))
