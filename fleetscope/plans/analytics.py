"""Fleet analytics over the enriched metro pings: activity maps, speed profiles, province roll-ups, hub traffic,
vehicle summaries and trajectory-derived tables.

Every job is a grouped aggregate over the enriched pings (partial aggregation before the shuffle, so a hot vehicle
or cell costs one small row per task), optionally followed by a window over the already-aggregated rows. Distinct
vehicle counts use :func:`fleetscope.operators.clean.vehicle_key`, which counts a NULL id as one vehicle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions.geo import flag, great_circle_km, grid_cell_id, grid_snap
from fleetscope.functions.timeparse import epoch_to_ntz
from fleetscope.operators.clean import vehicle_key
from fleetscope.operators.daily import ratio
from fleetscope.plans.stages import enriched, located
from fleetscope.profile import DEFAULT_PROFILE, Profile


def distinct_vehicles_col(name: str = "vehicles") -> Column:
    return F.count_distinct(vehicle_key(F.col("vehicle_id"))).alias(name)


def fleet_daily_kpis(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per local day: active vehicles, reports, distance, trip starts, hired share, mean vehicle utilization and
    long stops. Two-level aggregate: vehicle-day first, then day."""
    pings = enriched(spark, path, profile)
    per_vehicle = pings.groupBy(vehicle_key(F.col("vehicle_id")).alias("_v"), "date_only").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("distance_traveled_km").alias("km"),
        F.sum("trip_start").alias("starts"),
        F.sum("is_hired").alias("hired"),
        F.sum("is_long_stop").alias("long_stops"),
    )
    return per_vehicle.groupBy("date_only").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.sum("n").cast("bigint").alias("pings"),
        F.sum("km").alias("distance_km"),
        F.sum("starts").cast("bigint").alias("trip_starts"),
        (F.sum("hired") / F.sum("n")).alias("hired_share"),
        F.avg(ratio(F.col("hired"), F.col("n"))).alias("mean_utilization"),
        F.sum("long_stops").cast("bigint").alias("long_stops"),
    )


def hourly_utilization_profile(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Weekly profile: reports, hired and searching shares, mean speed and vehicles per weekday and local hour."""
    pings = located(spark, path, profile)
    return pings.groupBy("day_of_week", "hour").agg(
        F.count(F.lit(1)).alias("pings"),
        F.sum("is_hired").cast("bigint").alias("hired_pings"),
        (F.sum("is_hired") / F.count(F.lit(1))).alias("hired_share"),
        (F.sum("is_searching_fare") / F.count(F.lit(1))).alias("searching_share"),
        F.avg("speed").alias("avg_speed"),
        distinct_vehicles_col(),
    )


def grid_cell_activity(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Activity map: reports, vehicles, state counts, mean speed and first/last report per grid cell."""
    pings = located(spark, path, profile)
    return pings.groupBy("grid_cell", "lat_grid", "lon_grid").agg(
        F.count(F.lit(1)).alias("pings"),
        distinct_vehicles_col(),
        F.sum("is_hired").cast("bigint").alias("hired_pings"),
        F.sum("is_searching_fare").cast("bigint").alias("searching_pings"),
        F.sum("is_idle").cast("bigint").alias("idle_pings"),
        F.avg("speed").alias("avg_speed"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def _moving(spark: SparkSession, path: str, profile: Profile) -> DataFrame:
    return located(spark, path, profile).where(F.col("is_moving") == 1)


def area_speed_profile(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Moving reports per ring and local hour: count, mean and top speed, share at most 30 km/h."""
    return _moving(spark, path, profile).groupBy("area_type", "hour").agg(
        F.count(F.lit(1)).alias("moving_pings"),
        F.avg("speed").alias("avg_speed"),
        F.max("speed").alias("max_speed"),
        (F.count_if(F.col("speed") <= 30) / F.count(F.lit(1))).alias("slow_share"),
    )


def approx_speed_quantiles_by_area(
    spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE, accuracy: int = 10000
) -> DataFrame:
    """Moving reports per ring and hour with approximate median and 85th percentile speed (values of the data)."""
    q = F.percentile_approx("speed", [0.5, 0.85], accuracy)
    return (
        _moving(spark, path, profile)
        .groupBy("area_type", "hour")
        .agg(F.count(F.lit(1)).alias("moving_pings"), q.alias("_q"))
        .select("area_type", "hour", "moving_pings", F.col("_q")[0].alias("p50_speed"), F.col("_q")[1].alias("p85_speed"))
    )


def congestion_cells(
    spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE, min_moving: int = 20
) -> DataFrame:
    """Cells and hours with enough moving reports, ranked slowest first within each hour."""
    agg = (
        _moving(spark, path, profile)
        .groupBy("grid_cell", "hour")
        .agg(F.count(F.lit(1)).alias("moving_pings"), F.avg("speed").alias("avg_speed"), distinct_vehicles_col())
        .where(F.col("moving_pings") >= min_moving)
    )
    w = Window.partitionBy("hour").orderBy(F.col("avg_speed").asc())
    return agg.withColumn("speed_rank", F.rank().over(w).cast("int"))


def province_daily_summary(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per nearest province centre and local day: reports, vehicles, hired reports, trip starts, mean distance."""
    pings = enriched(spark, path, profile)
    return pings.groupBy("nearest_province", "date_only").agg(
        F.count(F.lit(1)).alias("pings"),
        distinct_vehicles_col(),
        F.sum("is_hired").cast("bigint").alias("hired_pings"),
        F.sum("trip_start").cast("bigint").alias("trip_starts"),
        F.avg("distance_to_nearest_center_km").alias("avg_distance_to_centre_km"),
    )


def province_area_rollup(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Reports and vehicles by province and ring, with province subtotals and a grand total (ROLLUP)."""
    pings = located(spark, path, profile)
    rolled = pings.rollup("nearest_province", "area_type").agg(
        F.count(F.lit(1)).alias("pings"),
        distinct_vehicles_col(),
        (F.lit(2) - F.grouping("nearest_province") - F.grouping("area_type")).cast("int").alias("level"),
    )
    return rolled.select("level", "nearest_province", "area_type", "pings", "vehicles")


def tourist_activity_by_cell(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Cells with tourist-proxy or airport-fare reports: those counts, their vehicles and near-hub reports."""
    pings = located(spark, path, profile)
    flagged = (F.col("is_tourist_activity_proxy") == 1) | (F.col("is_airport_fare_area") == 1)
    agg = pings.groupBy("grid_cell").agg(
        F.sum("is_tourist_activity_proxy").cast("bigint").alias("proxy_pings"),
        F.sum("is_airport_fare_area").cast("bigint").alias("airport_fare_pings"),
        F.count_distinct(F.when(flagged, vehicle_key(F.col("vehicle_id")))).alias("vehicles"),
        F.sum("is_near_tourist_hub").cast("bigint").alias("near_hub_pings"),
        F.count_if(flagged).alias("_flagged"),
    )
    return agg.where(F.col("_flagged") > 0).drop("_flagged")


def long_stop_hotspots(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Cells with long stops: how many, total and longest stop time, vehicles and stops with the engine on."""
    stops = enriched(spark, path, profile).where(F.col("is_long_stop") == 1)
    return stops.groupBy("grid_cell").agg(
        F.count(F.lit(1)).alias("long_stops"),
        F.sum("stop_duration").cast("bigint").alias("stop_seconds"),
        distinct_vehicles_col(),
        F.count_if(F.col("engine_acc") == 1).alias("engine_on_stops"),
        F.max("stop_duration").cast("bigint").alias("max_stop_seconds"),
    )


def cardinal_flow_by_cell(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Moving reports per cell and compass direction, their share of the cell's moving reports and mean speed."""
    agg = (
        _moving(spark, path, profile)
        .groupBy("grid_cell", "cardinal_direction")
        .agg(F.count(F.lit(1)).alias("pings"), F.avg("speed").alias("avg_speed"))
    )
    total = F.sum("pings").over(Window.partitionBy("grid_cell"))
    return agg.select("grid_cell", "cardinal_direction", "pings", (F.col("pings") / total).alias("share"), "avg_speed")


def cell_day_vehicle_sketches(pings: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per (grid_cell, date_only): exact reports and a mergeable HLL sketch of the non-NULL vehicle ids.

    Sketches of several days combine with ``hll_union_agg`` into week or month estimates without rereading pings.
    """
    return pings.groupBy("grid_cell", "date_only").agg(
        F.count(F.lit(1)).alias("pings"), F.hll_sketch_agg("vehicle_id", lg_k).alias("vehicle_sketch")
    )


def approx_distinct_vehicles_per_cell(
    spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE
) -> DataFrame:
    """Per cell and local day: exact reports and the sketch estimate of distinct vehicles."""
    sketches = cell_day_vehicle_sketches(located(spark, path, profile))
    return sketches.select(
        "grid_cell", "date_only", "pings", F.hll_sketch_estimate("vehicle_sketch").cast("bigint").alias("approx_vehicles")
    )


def vehicle_first_last_ping_daily(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Each vehicle's first and last report of each local day, positions, active span and report count."""
    pings = located(spark, path, profile)
    point = F.struct("timestamp", "lat", "lon", "local_s")
    agg = pings.groupBy("vehicle_id", "date_only").agg(
        F.min(point).alias("f"), F.max(point).alias("l"), F.count(F.lit(1)).alias("pings")
    )
    return agg.select(
        "vehicle_id",
        "date_only",
        F.col("f.timestamp").alias("first_time"),
        F.col("f.lat").alias("first_lat"),
        F.col("f.lon").alias("first_lon"),
        F.col("l.timestamp").alias("last_time"),
        F.col("l.lat").alias("last_lat"),
        F.col("l.lon").alias("last_lon"),
        (F.col("l.local_s") - F.col("f.local_s")).cast("bigint").alias("span_seconds"),
        "pings",
    )


def monthly_summary(pings: DataFrame) -> DataFrame:
    """Per vehicle and local month: active days, reports, distance, trip starts, hired reports, utilization and
    long stops; vehicle-day partial aggregates first so the month step shuffles one row per vehicle-day."""
    per_day = pings.groupBy("vehicle_id", "year", "month", "date_only").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("distance_traveled_km").alias("km"),
        F.sum("trip_start").alias("starts"),
        F.sum("is_hired").alias("hired"),
        F.sum("is_long_stop").alias("long_stops"),
    )
    return per_day.groupBy("vehicle_id", "year", "month").agg(
        F.count(F.lit(1)).alias("active_days"),
        F.sum("n").cast("bigint").alias("pings"),
        F.sum("km").alias("distance_km"),
        F.sum("starts").cast("bigint").alias("trip_starts"),
        F.sum("hired").cast("bigint").alias("hired_pings"),
        (F.sum("hired") / F.sum("n")).alias("utilization"),
        F.sum("long_stops").cast("bigint").alias("long_stops"),
    )


def vehicle_monthly_summary(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return monthly_summary(enriched(spark, path, profile))


def vehicle_utilization_rank(
    spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE, min_pings: int = 100
) -> DataFrame:
    """Vehicles with enough reports in a month, ranked by utilization (1 = highest; ties share a rank)."""
    monthly = monthly_summary(enriched(spark, path, profile)).where(
        F.col("vehicle_id").isNotNull() & (F.col("pings") >= min_pings)
    )
    w = Window.partitionBy("year", "month").orderBy(F.col("utilization").desc())
    return monthly.select(
        "year",
        "month",
        "vehicle_id",
        "pings",
        "utilization",
        F.rank().over(w).cast("int").alias("rank"),
        F.percent_rank().over(w).alias("pct_rank"),
    )


def data_quality_daily(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Per vehicle and local day: reports with irregular cadence or mismatching speed, their shares, the longest
    gap and zero-second gaps."""
    pings = enriched(spark, path, profile)
    n = F.count(F.lit(1))
    irregular = F.count_if(F.col("data_quality_flag") == "irregular")
    mismatch = F.count_if(F.col("speed_validation_flag") == "mismatch")
    return pings.groupBy("vehicle_id", "date_only").agg(
        n.alias("pings"),
        irregular.alias("irregular_pings"),
        mismatch.alias("mismatch_pings"),
        (irregular / n).alias("irregular_share"),
        (mismatch / n).alias("mismatch_share"),
        F.max("time_diff_seconds").alias("max_gap_seconds"),
        F.count_if(F.col("time_diff_seconds") == 0).alias("zero_gap_pings"),
    )


def _with_previous_cell(pings: DataFrame, profile: Profile) -> DataFrame:
    n = profile.cells_per_degree
    return pings.withColumn(
        "prev_cell", grid_cell_id(grid_snap(F.col("prev_lat"), n), grid_snap(F.col("prev_lon"), n))
    )


def cell_transitions_frame(pings: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Moves between grid cells from consecutive reports of a vehicle (needs the previous position)."""
    moves = _with_previous_cell(pings, profile).where(
        F.col("prev_local_s").isNotNull() & (F.col("prev_cell") != F.col("grid_cell"))
    )
    return moves.groupBy(F.col("prev_cell").alias("from_cell"), F.col("grid_cell").alias("to_cell")).agg(
        F.count(F.lit(1)).alias("moves"),
        distinct_vehicles_col(),
        F.sum("is_hired").cast("bigint").alias("hired_moves"),
        F.avg("time_diff_seconds").alias("avg_seconds"),
    )


def cell_transitions(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return cell_transitions_frame(enriched(spark, path, profile, keep_previous=True), profile)


def _hub_visits(pings: DataFrame, profile: Profile) -> DataFrame:
    """One row per (ping, hub) inside the hub's radius, with whether the previous report lies inside it too."""

    def inside(hub, lat: str, lon: str) -> Column:
        return great_circle_km(F.col(lat), F.col(lon), hub.lat, hub.lon, profile.earth_radius_km) <= hub.radius_km

    # Most pings are near no hub, so only visits become rows.
    visits = [
        F.when(
            inside(h, "lat", "lon"),
            F.struct(
                F.lit(h.name).alias("hub"),
                F.coalesce(inside(h, "prev_lat", "prev_lon"), F.lit(False)).alias("prev_inside"),
            ),
        )
        for h in profile.hubs
    ]
    return pings.withColumn("_visit", F.explode(F.array_compact(F.array(*visits)))).select("*", "_visit.*").drop("_visit")


def hub_arrivals(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Arrivals (a report inside a hub whose previous report was not) per hub, local day and hour."""
    visits = _hub_visits(enriched(spark, path, profile, keep_previous=True), profile)
    arrivals = visits.where(F.col("prev_local_s").isNotNull() & ~F.col("prev_inside"))
    return arrivals.groupBy("hub", "date_only", "hour").agg(
        F.count(F.lit(1)).alias("arrivals"),
        distinct_vehicles_col(),
        F.sum("is_hired").cast("bigint").alias("hired_arrivals"),
    )


def hub_dwell_time(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Seconds between consecutive reports both inside the same hub, per hub and local day, split by hire."""
    visits = _hub_visits(enriched(spark, path, profile, keep_previous=True), profile)
    steps = visits.where(F.col("prev_inside") & F.col("prev_local_s").isNotNull())
    return steps.groupBy("hub", "date_only").agg(
        F.sum("time_diff_seconds").cast("bigint").alias("dwell_seconds"),
        F.coalesce(F.sum(F.when(F.col("is_hired") == 1, F.col("time_diff_seconds"))), F.lit(0))
        .cast("bigint")
        .alias("hired_seconds"),
        distinct_vehicles_col(),
    )


def gps_outages(
    spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE, min_gap_seconds: int = 900
) -> DataFrame:
    """Silences longer than the limit that began with the engine on, with how far the vehicle moved meanwhile."""
    pings = enriched(spark, path, profile, keep_previous=True)
    gaps = pings.where((F.col("time_diff_seconds") > min_gap_seconds) & (F.col("prev_engine_acc") == 1))
    return gaps.select(
        "vehicle_id",
        epoch_to_ntz(F.col("prev_local_s")).alias("gap_start"),
        F.col("timestamp").alias("gap_end"),
        F.col("time_diff_seconds").alias("gap_seconds"),
        F.col("distance_traveled_km").alias("jump_km"),
        "date_only",
    )


def resample_minutes(pings: DataFrame, max_gap_seconds: int = 300) -> DataFrame:
    """One interpolated position per whole local minute inside each short gap between consecutive reports."""
    gaps = pings.where(
        F.col("prev_local_s").isNotNull()
        & (F.col("time_diff_seconds") > 0)
        & (F.col("time_diff_seconds") <= max_gap_seconds)
    )
    first_minute = F.floor(F.col("prev_local_s") / 60) + 1
    last_minute = F.floor(F.col("local_s") / 60)
    minutes = (
        gaps.where(last_minute >= first_minute)
        .withColumn("_k", F.explode(F.sequence(first_minute, last_minute)))
        .withColumn("_m", F.col("_k") * 60)
    )
    frac = (F.col("_m") - F.col("prev_local_s")) / (F.col("local_s") - F.col("prev_local_s"))
    return minutes.select(
        "vehicle_id",
        epoch_to_ntz(F.col("_m")).alias("minute"),
        (F.col("prev_lat") + (F.col("lat") - F.col("prev_lat")) * frac).alias("lat"),
        (F.col("prev_lon") + (F.col("lon") - F.col("prev_lon")) * frac).alias("lon"),
        F.col("is_hired").alias("hired"),
    )


def trajectory_resample_1min(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    return resample_minutes(enriched(spark, path, profile, keep_previous=True))
