"""Batch jobs for the cleaning and feature stages of the processed ping table.

Every job takes a Spark session and the folder holding the raw tables (``pings``, ``pings_fw2``, ``ping_files``) and
returns a DataFrame. Jobs whose plan forks over the trajectory (a window plus a boundary summary) first store the
deduplicated metro pings in buckets of (vehicle, slice): that one job scans and shuffles the raw rows, and every branch
after it reads the buckets in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.geo import flag, in_box
from fleetscope.operators import clean as C
from fleetscope.operators import daily as D
from fleetscope.operators import features as X
from fleetscope.profile import DEFAULT_PROFILE, Profile
from fleetscope.sources.feeds import raw_reports
from fleetscope.sources.storage import laid_out, run_dir, write_table

KEY = list(C.PING_KEY)


def metro(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Stored metro pings with calendar and vehicle state and the layout columns of the trajectory operators."""
    frame = C.stored_metro(raw_reports(spark, path), profile)
    return frame.transform(X.add_calendar).transform(X.add_vehicle_state, profile)


def steps(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE, keep_previous: bool = False) -> DataFrame:
    """Metro pings with calendar, state and every trajectory feature."""
    return metro(spark, path, profile).transform(X.add_steps, profile, keep_previous)


def enriched(
    spark: SparkSession,
    path: str,
    profile: Profile = DEFAULT_PROFILE,
    keep_previous: bool = False,
    store: tuple[str, ...] = (),
) -> DataFrame:
    """Metro pings with every per-ping feature; jobs that read them several times have the columns ``store`` stored."""
    out = (
        steps(spark, path, profile, keep_previous)
        .transform(X.add_centres, profile)
        .transform(X.add_grid, profile)
        .transform(X.add_hubs, profile)
    )
    return laid_out(spark, out.select(*store, *C.LAYOUT), C.LAYOUT) if store else out


def located(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Metro pings with calendar, state, centre, grid and hub features but no trajectory steps.

    For jobs that read no previous ping: one lazy plan with a single exchange and no checkpoint.
    """
    frame = C.metro_frame(raw_reports(spark, path), profile).transform(X.add_calendar)
    return (
        frame.transform(X.add_vehicle_state, profile)
        .transform(X.add_centres, profile)
        .transform(X.add_grid, profile)
        .transform(X.add_hubs, profile)
    )


def clean_pings(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Both feeds cleaned and deduplicated; the table is written to the shared store, where it stays, and read back.

    Raises ValueError when no row survives the folder and time rules, which means no usable folder was loaded.
    """
    target = run_dir(spark, "clean_pings")
    write_table(C.clean_pings(raw_reports(spark, path), profile), target)
    table = spark.read.parquet(target)
    if table.limit(1).count() == 0:
        raise ValueError(f"no clean ping could be loaded from {path}")
    return table


def metro_pings(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return C.metro_pings(raw_reports(spark, path), profile)


def calendar_features(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    frame = C.metro_frame(raw_reports(spark, path), profile).transform(X.add_calendar)
    return frame.select(*KEY, *X.CALENDAR_COLUMNS)


def vehicle_state_features(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    frame = C.metro_frame(raw_reports(spark, path), profile).transform(X.add_vehicle_state, profile)
    return frame.select(*KEY, *X.STATE_COLUMNS)


def centre_features(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    frame = C.metro_frame(raw_reports(spark, path), profile).transform(X.add_centres, profile)
    return frame.select(*KEY, *X.centre_columns(profile))


def grid_cells(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    frame = C.metro_frame(raw_reports(spark, path), profile).transform(X.add_grid, profile)
    return frame.select(*KEY, *X.GRID_COLUMNS)


def hub_features(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    frame = C.metro_frame(raw_reports(spark, path), profile).transform(X.add_calendar)
    frame = frame.transform(X.add_vehicle_state, profile).transform(X.add_hubs, profile)
    return frame.select(*KEY, *X.hub_columns(profile))


def ping_steps(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return steps(spark, path, profile).select(*KEY, *X.STEP_COLUMNS)


def trip_markers(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return steps(spark, path, profile).select(*KEY, *X.MARKER_COLUMNS)


def stop_features(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return steps(spark, path, profile).select(*KEY, *X.STOP_COLUMNS)


def data_quality_flags(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return steps(spark, path, profile).select(*KEY, *X.QUALITY_COLUMNS)


def vehicle_day_stats(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    frame = steps(spark, path, profile).withColumn(
        "is_in_bmr", flag(in_box(F.col("lat"), F.col("lon"), profile.metro_box))
    )
    return D.vehicle_day_stats(frame)
