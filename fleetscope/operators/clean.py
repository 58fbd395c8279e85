"""Cleaning: local time, the filter rules, value repair and deduplication.

The rules run in a fixed order (folder, time, fix, country, deduplication, metro box) and each one is exposed as a
boolean column so that the audit reports can count and quarantine exactly what the cleaning removes.

Layout. Rows are hash-partitioned once by (vehicle key, time slice). Deduplication, the trajectory windows and the
per-slice summaries all cluster on a superset of those two columns, so the whole chain from scan to features needs a
single exchange of the large data. The vehicle key ``_v`` encodes NULL as its own value so that joins on it never lose
the NULL vehicle; the time slice ``_bucket`` splits a busy vehicle (one id shared by many devices) across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.functions.geo import in_box
from fleetscope.functions.state import repair_heading, repair_speed
from fleetscope.functions.timeparse import epoch_to_ntz, local_cutoff_seconds, local_seconds
from fleetscope.profile import DEFAULT_PROFILE, Profile
from fleetscope.sources.feeds import CORE_COLUMNS, folder_is_valid
from fleetscope.sources.storage import laid_out

PING_KEY = ("vehicle_id", "timestamp", "lat", "lon")
TRAJECTORY_ORDER = ("timestamp", "lat", "lon")
SURVIVOR_ORDER = ("speed", "heading", "for_hire_light", "engine_acc", "gpsvalid")

CLEAN_COLUMNS = CORE_COLUMNS
METRO_COLUMNS = CORE_COLUMNS + ("date_only", "year", "month")
LAYOUT = ("_v", "_bucket")

STAGES = ("raw", "valid_folder", "valid_time", "gps_fix", "in_country", "deduplicated", "in_metro")


def vehicle_key(vehicle_id: Column) -> Column:
    """Injective, never-NULL key for a vehicle id: NULL becomes '' and every id gets a '#' prefix."""
    return F.when(vehicle_id.isNull(), F.lit("")).otherwise(F.concat(F.lit("#"), vehicle_id))


def with_local_time(raw: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Add ``local_s`` (local wall-clock epoch seconds) and ``timestamp`` (local ``TIMESTAMP_NTZ``)."""
    local = local_seconds(F.col("epoch_s"), profile.offset_seconds)
    return raw.withColumn("local_s", local).withColumn("timestamp", epoch_to_ntz(F.col("local_s")))


def rule_columns(profile: Profile = DEFAULT_PROFILE) -> dict[str, Column]:
    """Each cleaning rule as a never-NULL boolean over the standardized raw shape with local time."""
    cutoff = local_cutoff_seconds(profile.min_date)
    return {
        "valid_folder": folder_is_valid(F.col("date"), profile),
        "valid_time": F.coalesce(F.col("local_s") >= F.lit(cutoff), F.lit(False)),
        "gps_fix": F.coalesce(
            (F.col("gpsvalid") == 1) | ((F.col("lat") != 0) & (F.col("lon") != 0)), F.lit(False)
        ),
        "in_country": F.coalesce(in_box(F.col("lat"), F.col("lon"), profile.country_box), F.lit(False)),
        "in_metro": F.coalesce(in_box(F.col("lat"), F.col("lon"), profile.metro_box), F.lit(False)),
    }


def passes_cleaning_filters(profile: Profile = DEFAULT_PROFILE) -> Column:
    rules = rule_columns(profile)
    return rules["valid_folder"] & rules["valid_time"] & rules["gps_fix"] & rules["in_country"]


def repair_values(df: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return df.withColumns(
        {"speed": repair_speed(F.col("speed"), profile.speed_max_kmh), "heading": repair_heading(F.col("heading"))}
    )


def filtered_reports(raw: DataFrame, profile: Profile = DEFAULT_PROFILE, metro_only: bool = False) -> DataFrame:
    """Rows that reach deduplication: folder, time, fix and country rules passed, values repaired.

    With ``metro_only`` the metro box is applied here as well; it commutes with deduplication because latitude and
    longitude are part of the ping key, and filtering first keeps the shuffle small.
    """
    df = with_local_time(raw, profile).where(passes_cleaning_filters(profile))
    if metro_only:
        df = df.where(rule_columns(profile)["in_metro"])
    return repair_values(df, profile)


# Copies equal in the survivor order are identical in the clean columns; the earlier file wins so that reports
# showing raw values (quarantine) are deterministic too.
TIE_BREAK = ("source", "file_id", "timestamp_text")


def survivor_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in SURVIVOR_ORDER + TIE_BREAK]


def hot_vehicles(df: DataFrame, share: float) -> DataFrame:
    """Vehicle keys holding more than ``share`` of the rows of ``df``: at most 1/share of them, whatever the data size.

    Reads only ``vehicle_id`` (the scan is pruned to that column): one partial aggregate over the vehicle key and one
    scalar (the row total) returned to the driver.
    """
    counts = df.groupBy(vehicle_key(F.col("vehicle_id")).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    return counts.where(F.col("_n") > share * total).select("_v", F.lit(True).alias("_hot"))


def with_layout(df: DataFrame, profile: Profile = DEFAULT_PROFILE, counted: DataFrame | None = None) -> DataFrame:
    """Add the vehicle key and time slice and hash-partition on them (the one large exchange of a pipeline).

    Hot vehicles get the finer slice; their list has a proven bound (1 / hot_share rows), so it is broadcast. They are
    counted over ``counted`` (the raw rows, whose scan prunes to the id column) or else over ``df`` itself.
    """
    size = F.lit(profile.bucket_seconds)
    if profile.hot_bucket_seconds != profile.bucket_seconds:
        hot = hot_vehicles(df if counted is None else counted, profile.hot_share)
    df = df.withColumn("_v", vehicle_key(F.col("vehicle_id")))
    if profile.hot_bucket_seconds != profile.bucket_seconds:
        df = df.join(F.broadcast(hot), "_v", "left")
        size = F.when(F.col("_hot"), F.lit(profile.hot_bucket_seconds)).otherwise(size)
    df = df.withColumn("_bucket", F.floor(F.col("local_s") / size))
    return df.drop("_hot").repartition("_v", "_bucket") if "_hot" in df.columns else df.repartition("_v", "_bucket")


def with_duplicate_rank(df: DataFrame, *extra_partition: str) -> DataFrame:
    """Add ``_dup_rank``: 1 for the row that survives deduplication of its ping key, 2, 3, ... for the copies.

    Expects :func:`with_layout`; the window clusters on a superset of the layout columns and needs no new exchange.
    """
    w = Window.partitionBy(*extra_partition, "_v", "_bucket", *TRAJECTORY_ORDER).orderBy(*survivor_order())
    return df.withColumn("_dup_rank", F.row_number().over(w))


def deduplicate(df: DataFrame) -> DataFrame:
    """One row per ping key: the first by repaired speed, heading, light, engine and fix, ascending, NULLs last."""
    return with_duplicate_rank(df).where(F.col("_dup_rank") == 1).drop("_dup_rank")


def with_local_date(df: DataFrame) -> DataFrame:
    d = F.to_date(F.col("timestamp"))
    return df.withColumns({"date_only": d, "year": F.year(d).cast("int"), "month": F.month(d).cast("int")})


def clean_frame(raw: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Clean pings with the layout columns kept (``_v``, ``_bucket``, ``local_s``, ``source``, ``file_id``)."""
    return deduplicate(with_layout(filtered_reports(raw, profile), profile, counted=raw))


def metro_frame(raw: DataFrame, profile: Profile = DEFAULT_PROFILE, where: Column | None = None) -> DataFrame:
    """Metro pings with the layout columns kept, ready for the trajectory operators.

    ``where`` is an extra row filter (for example a local-time range) applied before the shuffle.
    """
    rows = filtered_reports(raw, profile, metro_only=True)
    if where is not None:
        rows = rows.where(where)
    return with_local_date(deduplicate(with_layout(rows, profile, counted=raw)))


def stored_metro(raw: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Metro pings stored once in their (vehicle, slice) layout, for jobs that read them in several branches."""
    frame = metro_frame(raw, profile).select(*METRO_COLUMNS, "local_s", *LAYOUT)
    return laid_out(raw.sparkSession, frame, LAYOUT, placed=True)


def clean_pings(raw: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """The clean ping table: nine columns, unique on the ping key."""
    return clean_frame(raw, profile).select(*CLEAN_COLUMNS)


def metro_pings(raw: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Clean pings inside the metro box with their local date, year and month."""
    return metro_frame(raw, profile).select(*METRO_COLUMNS)
