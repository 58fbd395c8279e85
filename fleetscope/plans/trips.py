"""Trips, pickups, working sessions and standstills: tables built from runs of consecutive pings.

A trip runs from a ping with ``trip_start`` to the next ping with any trip marker and is complete when that marker is
a ``trip_end``. The next marker is found with :func:`fleetscope.operators.trajectory.with_next` over the marker pings
only, and each ping is assigned to the segment of the latest marker at or before it with
:func:`fleetscope.operators.trajectory.carry_forward`; segment totals are then one grouped aggregate. Sessions and
standstills use the same segment idea with other start rules. No step collects a vehicle's history in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions.geo import centre_distance_columns, nearest_centre_name
from fleetscope.operators.trajectory import carry_forward, with_next, with_previous
from fleetscope.plans.analytics import distinct_vehicles_col
from fleetscope.plans.stages import enriched
from fleetscope.profile import DEFAULT_PROFILE, Profile

POINT = ("timestamp", "lat", "lon")
#: The columns that trips, sessions and standstills are made of.
TRIP_COLUMNS = ("vehicle_id", *POINT, "local_s", "trip_start", "trip_end", "time_diff_seconds", "distance_traveled_km", "grid_cell")
SESSION_COLUMNS = ("vehicle_id", *POINT, "local_s", "time_diff_seconds", "distance_traveled_km", "is_hired", "trip_start")
STANDSTILL_COLUMNS = ("vehicle_id", *POINT, "local_s", "is_stationary", "engine_acc")


def between_markers(pings: DataFrame, first: str, last: str, columns: list[str]) -> DataFrame:
    """Marker pings of kind ``first`` whose next marker is of kind ``last`` ('start' or 'end' of a hire).

    Adds ``next_`` + c for each of ``columns`` and, over the pings strictly between the two markers, ``_seg_pings`` (the
    first marker counted too), ``_seg_km`` and the longest step ``_seg_gap``.
    """
    marker = (F.col("trip_start") == 1) | (F.col("trip_end") == 1)
    kind = F.when(F.col("trip_start") == 1, F.lit("start")).when(F.col("trip_end") == 1, F.lit("end"))
    pings = pings.withColumn("_kind", kind)
    paired = with_next(pings.where(marker), ["_kind", *columns])
    chosen = paired.where((F.col("_kind") == first) & (F.col("next__kind") == last))
    segments = carry_forward(
        pings.withColumn("_seg_start", F.when(marker, F.struct(*POINT))), "_seg_start", "_segment"
    )
    seg_stats = (
        segments.where(F.col("_segment").isNotNull())
        .groupBy("_v", "_segment")
        .agg(
            F.count(F.lit(1)).alias("_seg_pings"),
            F.coalesce(F.sum(F.when(~marker, F.col("distance_traveled_km"))), F.lit(0.0)).alias("_seg_km"),
            F.max(F.when(~marker, F.col("time_diff_seconds"))).alias("_seg_gap"),
        )
    )
    return chosen.withColumn("_segment", F.struct(*POINT)).join(seg_stats, ["_v", "_segment"])


def trips_frame(pings: DataFrame) -> DataFrame:
    """One row per completed trip from enriched pings that carry the layout columns."""
    joined = between_markers(pings, "start", "end", [*POINT, "local_s", "distance_traveled_km", "grid_cell"])
    return joined.select(
        "vehicle_id",
        F.col("timestamp").alias("start_time"),
        F.col("lat").alias("start_lat"),
        F.col("lon").alias("start_lon"),
        F.col("next_timestamp").alias("end_time"),
        F.col("next_lat").alias("end_lat"),
        F.col("next_lon").alias("end_lon"),
        (F.col("next_local_s") - F.col("local_s")).cast("bigint").alias("duration_seconds"),
        (F.col("_seg_pings") + 1).cast("bigint").alias("pings"),
        (F.col("_seg_km") + F.col("next_distance_traveled_km")).alias("distance_km"),
        F.col("grid_cell").alias("start_cell"),
        F.col("next_grid_cell").alias("end_cell"),
    )


def trips_table(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return trips_frame(enriched(spark, path, profile, store=TRIP_COLUMNS))


def search_after_dropoff(
    spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE, gap_seconds: int = 1800
) -> DataFrame:
    """How long and how far taxis run empty from a drop-off to the next hire, per drop-off cell and time of day.

    A search with a step longer than ``gap_seconds`` doesn't count: the shift ended in between.
    """
    pings = enriched(spark, path, profile, store=(*TRIP_COLUMNS, "time_of_day"))
    found = between_markers(pings, "end", "start", ["local_s", "distance_traveled_km", "time_diff_seconds"])
    return found.where(F.greatest("_seg_gap", "next_time_diff_seconds") <= gap_seconds).groupBy("grid_cell", "time_of_day").agg(
        F.count(F.lit(1)).alias("searches"),
        F.avg(F.col("next_local_s") - F.col("local_s")).alias("mean_seconds"),
        F.avg(F.col("_seg_km") + F.col("next_distance_traveled_km")).alias("mean_empty_km"),
    )


def waiting_curve(pings: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Share of searches still without a hire after each length, per ring and time of day of their start.

    A search ends unhired when the light is lost, a step is longer than ``gap_seconds`` or the trajectory ends. It still
    counts as waiting up to then, so long searches that were cut off don't make waiting look shorter than it is.
    """
    starts = F.col("trip_end") == 1
    breaks = ~F.coalesce(F.col("for_hire_light") == 1, F.lit(False)) | (F.col("time_diff_seconds") > gap_seconds)
    events = with_next(pings.where(starts | breaks), ["local_s", "time_diff_seconds", "for_hire_light"])
    last = pings.groupBy("_v").agg(F.max("local_s").alias("_last"))
    hired = F.coalesce((F.col("next_for_hire_light") == 0) & (F.col("next_time_diff_seconds") <= gap_seconds), F.lit(False))
    before = F.coalesce(F.col("next_local_s") - F.col("next_time_diff_seconds"), F.col("_last"))
    until = F.when(hired, F.col("next_local_s")).otherwise(before)
    found = events.where(starts).join(last, "_v").select("area_type", "time_of_day", (until - F.col("local_s")).cast("bigint").alias("seconds"), hired.alias("hired"))
    lengths = found.groupBy("area_type", "time_of_day", "seconds").agg(F.count(F.lit(1)).alias("searches"), F.count_if("hired").alias("hires"))
    group = Window.partitionBy("area_type", "time_of_day")
    ranked = lengths.withColumn("at_risk", F.sum("searches").over(group.orderBy(F.desc("seconds")))).where("hires > 0")
    vacant = F.product(1 - F.col("hires") / F.col("at_risk")).over(group.orderBy("seconds"))
    return ranked.select("area_type", "time_of_day", "seconds", "at_risk", "hires", vacant.alias("still_vacant"))


def hire_waiting_curve(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """How likely a vacant taxi is to be hired within a given time."""
    columns = ("vehicle_id", *POINT, "local_s", "trip_end", "for_hire_light", "time_diff_seconds", "area_type", "time_of_day")
    return waiting_curve(enriched(spark, path, profile, store=columns))


def trip_od_matrix(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Completed trips between nearest provinces of their start and end: count, mean duration and distance."""
    trips = trips_table(spark, path, profile)

    def province(lat: str, lon: str):
        return nearest_centre_name(list(centre_distance_columns(F.col(lat), F.col(lon), profile).values()), profile)

    with_od = trips.withColumns(
        {"origin": province("start_lat", "start_lon"), "destination": province("end_lat", "end_lon")}
    )
    return with_od.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("duration_seconds").alias("avg_duration_seconds"),
        F.avg("distance_km").alias("avg_distance_km"),
        distinct_vehicles_col(),
    )


def trip_duration_percentiles(
    spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE, accuracy: int = 10000
) -> DataFrame:
    """Per local start hour: trips and approximate median and 90th percentile duration."""
    trips = trips_table(spark, path, profile)
    q = F.percentile_approx("duration_seconds", [0.5, 0.9], accuracy)
    return (
        trips.groupBy(F.hour("start_time").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .select("hour", "trips", F.col("_q")[0].alias("p50_seconds"), F.col("_q")[1].alias("p90_seconds"))
    )


def trip_duration_model(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per local start hour, least squares of duration on distance: intercept, seconds per km and R^2."""
    trips = trips_table(spark, path, profile).withColumn("_y", F.col("duration_seconds").cast("double"))
    agg = trips.groupBy(F.hour("start_time").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.var_pop("distance_km").alias("_vx"),
        F.var_pop("_y").alias("_vy"),
        F.covar_pop("distance_km", "_y").alias("_cxy"),
        F.avg("distance_km").alias("_mx"),
        F.avg("_y").alias("_my"),
    )
    fit = (F.col("trips") >= 2) & (F.col("_vx") > 0)
    slope = F.when(fit, F.col("_cxy") / F.col("_vx"))
    return agg.select(
        "hour",
        "trips",
        F.when(fit, F.col("_my") - slope * F.col("_mx")).alias("intercept_seconds"),
        slope.alias("seconds_per_km"),
        F.when(fit & (F.col("_vy") > 0), F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy"))).alias("r2"),
    )


def _starts(spark: SparkSession, path: str, profile: Profile) -> DataFrame:
    return enriched(spark, path, profile).where(F.col("trip_start") == 1)


def airport_pickups_daily(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Trip starts within the fare radius of an airport, per airport and local day."""
    starts = _starts(spark, path, profile)
    airport = None
    for name in profile.airports:
        near = F.col(f"distance_to_{name}_km") <= profile.airport_fare_radius_km
        airport = F.when(near, F.lit(name)) if airport is None else airport.when(near, F.lit(name))
    at_airport = starts.withColumn("airport", airport).where(F.col("airport").isNotNull())
    return at_airport.groupBy("airport", "date_only").agg(F.count(F.lit(1)).alias("pickups"), distinct_vehicles_col())


def pickup_hotspots_by_hour(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Trip starts per grid cell and local hour, with vehicles and weekend starts."""
    return _starts(spark, path, profile).groupBy("grid_cell", "hour").agg(
        F.count(F.lit(1)).alias("pickups"),
        distinct_vehicles_col(),
        F.count_if(F.col("is_weekend") == 1).alias("weekend_pickups"),
    )


def top_pickup_cells(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE, n: int = 20) -> DataFrame:
    """The ``n`` cells with most trip starts, by count descending then cell id; rank is the position."""
    per_cell = _starts(spark, path, profile).groupBy("grid_cell", "lat_grid", "lon_grid").agg(
        F.count(F.lit(1)).alias("pickups")
    )
    order = [F.col("pickups").desc(), F.col("grid_cell").asc()]
    top = per_cell.orderBy(*order).limit(n)
    # The window runs over at most n rows that remain after the top-n cut.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "grid_cell", "lat_grid", "lon_grid", "pickups")


def sessions_frame(pings: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Working sessions: a new one at a vehicle's first ping and after every gap longer than ``gap_seconds``."""
    starts = F.col("time_diff_seconds").isNull() | (F.col("time_diff_seconds") > gap_seconds)
    marked = pings.withColumn("_is_start", starts).withColumn(
        "_start", F.when(F.col("_is_start"), F.struct(*POINT, "local_s"))
    )
    seg = carry_forward(marked, "_start", "_session")
    return seg.groupBy("_v", "vehicle_id", "_session").agg(
        F.count(F.lit(1)).alias("pings"),
        F.max("local_s").alias("_end_s"),
        F.max(F.struct(*POINT)).alias("_last"),
        F.coalesce(F.sum(F.when(~F.col("_is_start"), F.col("distance_traveled_km"))), F.lit(0.0)).alias(
            "distance_km"
        ),
        F.sum("is_hired").cast("bigint").alias("hired_pings"),
        F.sum("trip_start").cast("bigint").alias("trip_starts"),
    ).select(
        "vehicle_id",
        F.col("_session.timestamp").alias("session_start"),
        F.col("_last.timestamp").alias("session_end"),
        (F.col("_end_s") - F.col("_session.local_s")).cast("bigint").alias("duration_seconds"),
        "pings",
        "distance_km",
        "hired_pings",
        "trip_starts",
    )


def driver_shift_sessions(
    spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE, gap_seconds: int = 1800
) -> DataFrame:
    return sessions_frame(enriched(spark, path, profile, store=SESSION_COLUMNS), gap_seconds)


def standstills_frame(pings: DataFrame, min_seconds: int = 900) -> DataFrame:
    """Maximal runs of consecutive pings that are stationary with the engine on, lasting at least ``min_seconds``.

    Needs ``prev_`` columns of the stationary and engine state; a run starts where the previous ping is not in the
    state, and a ping out of the state cuts the run (its carried value is a break marker).
    """
    in_state = (F.col("is_stationary") == 1) & (F.col("engine_acc") == 1)
    prev_in_state = F.coalesce((F.col("prev_is_stationary") == 1) & (F.col("prev_engine_acc") == 1), F.lit(False))
    start = in_state & ~prev_in_state
    value = F.when(start, F.struct(F.lit(False).alias("brk"), *[F.col(c) for c in POINT], "local_s")).when(
        ~in_state,
        F.struct(
            F.lit(True).alias("brk"),
            *[F.lit(None).cast(t).alias(n) for n, t in zip(POINT + ("local_s",), ("timestamp_ntz", "double", "double", "bigint"))],
        ),
    )
    marked = pings.withColumn("_in_state", in_state).withColumn("_run_value", value)
    seg = carry_forward(marked, "_run_value", "_run").where(F.col("_in_state") & ~F.col("_run.brk"))
    runs = seg.groupBy("_v", "vehicle_id", "_run").agg(
        F.count(F.lit(1)).alias("pings"), F.max("local_s").alias("_end_s"), F.max("timestamp").alias("run_end")
    )
    duration = (F.col("_end_s") - F.col("_run.local_s")).cast("bigint")
    return runs.where(duration >= min_seconds).select(
        "vehicle_id",
        F.col("_run.timestamp").alias("run_start"),
        "run_end",
        duration.alias("duration_seconds"),
        "pings",
        F.col("_run.lat").alias("lat"),
        F.col("_run.lon").alias("lon"),
    )


def stop_alerts(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE, min_seconds: int = 900) -> DataFrame:
    """Standstills with the engine on of at least ``min_seconds`` over all metro pings (batch form)."""
    pings = enriched(spark, path, profile, store=STANDSTILL_COLUMNS)
    with_prev = with_previous(pings, ["is_stationary", "engine_acc"], prefix="prev_")
    return standstills_frame(with_prev, min_seconds)
