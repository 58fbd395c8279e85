"""What trips tell about the roads: light lines for maps, travel times to the hubs, and trips as open data."""

from __future__ import annotations

import heapq
import math
import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.geo import centre_distance_columns, great_circle_km, grid_cell_id, grid_snap, nearest_centre_name
from fleetscope.operators.clean import vehicle_key
from fleetscope.operators.trajectory import carry_forward, with_next
from fleetscope.plans.analytics import cell_transitions_frame
from fleetscope.plans.stages import enriched
from fleetscope.plans.trips import POINT, TRIP_COLUMNS, trips_table
from fleetscope.profile import DEFAULT_PROFILE, Profile
from fleetscope.sources.storage import materialize, run_dir, write_table

# Functions of this module that tasks call travel with the job, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def kept_points(x: np.ndarray, y: np.ndarray, most_km: float) -> np.ndarray:
    """Places of the points to keep so that no dropped one lies more than ``most_km`` from the line between its neighbours."""
    kept, open_ = [0, len(x) - 1], [(0, len(x) - 1)]
    while open_:
        first, last = open_.pop()
        if last - first < 2:
            continue
        px, py = x[first + 1 : last] - x[first], y[first + 1 : last] - y[first]
        dx, dy = x[last] - x[first], y[last] - y[first]
        square = dx * dx + dy * dy
        along = np.clip((px * dx + py * dy) / square, 0, 1) if square else 0.0
        away = np.hypot(px - along * dx, py - along * dy)
        farthest = int(away.argmax())
        if away[farthest] > most_km:
            at = first + 1 + farthest
            kept.append(at)
            open_ += [(first, at), (at, last)]
    return np.unique(kept)


def light_routes(pings: DataFrame, profile: Profile = DEFAULT_PROFILE, most_km: float = 0.05) -> DataFrame:
    """The kept pings of every completed trip, from a stored trajectory with trip markers.

    Trips stream through the tasks in order, so a task holds one trip and a batch of rows at a time. Distances are taken
    on a flat map around the first centre.
    """
    marker = (F.col("trip_start") == 1) | (F.col("trip_end") == 1)
    here = F.struct(*POINT)
    pings = pings.select("vehicle_id", *POINT, "local_s", "trip_start", "trip_end", "_v", "_bucket")
    ends = with_next(pings.where(marker), ["trip_end", *POINT]).where((F.col("trip_start") == 1) & (F.col("next_trip_end") == 1))
    trips = ends.select("vehicle_id", "_v", here.alias("start"), *[F.col(f"next_{c}").alias(c) for c in POINT])
    placed = carry_forward(pings.withColumn("_from", F.when(marker, here)), "_from", "start").select("vehicle_id", "_v", "start", *POINT)
    inside = placed.join(trips.select("_v", "start"), ["_v", "start"]).select("vehicle_id", "_v", "start", *POINT)
    rows = inside.unionByName(trips).withColumn("opens", F.col("start") == here)
    rows = rows.repartition("_v", "start").sortWithinPartitions("_v", "start", *POINT)
    rows = rows.select("vehicle_id", *POINT, F.col("start.timestamp").alias("start_time"), "opens")
    radius = profile.earth_radius_km
    # Plain numbers, as tasks can't load the profile's classes.
    narrowed = math.cos(math.radians(profile.centres[0].lat))

    def thinned(table: pa.Table) -> pa.Table:
        north = radius * np.radians(table["lat"].to_numpy())
        east = radius * np.radians(table["lon"].to_numpy()) * narrowed
        bounds = [*np.flatnonzero(table["opens"].to_numpy(zero_copy_only=False)), table.num_rows]
        kept = [first + kept_points(east[first:last], north[first:last], most_km) for first, last in zip(bounds, bounds[1:], strict=False)]
        dropped = np.concatenate([np.diff(own, prepend=own[0] - 1) - 1 for own in kept])
        point = np.concatenate([np.arange(1, len(own) + 1) for own in kept])
        out = table.take(pa.array(np.concatenate(kept))).drop_columns("opens")
        return out.append_column("point", pa.array(point, pa.int32())).append_column("dropped", pa.array(dropped, pa.int64()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []
        for batch in batches:
            opens = np.flatnonzero(batch.column("opens").to_numpy(zero_copy_only=False))
            if len(opens):
                # The trip that the last batches began is complete; the last one here may go on.
                waiting.append(batch.slice(0, opens[-1]))
                done = pa.Table.from_batches(waiting)
                if done.num_rows:
                    yield from thinned(done).to_batches()
                waiting = [batch.slice(opens[-1])]
            else:
                waiting.append(batch)
        if waiting and sum(batch.num_rows for batch in waiting):
            yield from thinned(pa.Table.from_batches(waiting)).to_batches()

    return rows.mapInArrow(run, "vehicle_id string, timestamp timestamp_ntz, lat double, lon double, start_time timestamp_ntz, point int, dropped bigint")


def trip_routes(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Every completed trip's route as a line within 50 metres of its pings; written as a table and read back."""
    target = run_dir(spark, "trip-routes")
    write_table(light_routes(enriched(spark, path, profile, store=TRIP_COLUMNS), profile), target)
    return spark.read.parquet(target)


def passages(pings: DataFrame, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Ways between neighbouring cells that taxis drove: from_cell, to_cell and the seconds they take.

    The time is the distance between the cells' points at the mean speed of hired taxis in both.
    """
    hired = F.col("is_hired") == 1
    cells = pings.groupBy("grid_cell", "lat_grid", "lon_grid").agg(
        F.coalesce(F.sum(F.when(hired, F.col("speed"))), F.lit(0.0)).alias("speeds"), F.count_if(hired).alias("pings")
    )
    cells = materialize(pings.sparkSession, cells, "cell-speeds")
    ends = [cells.select(F.col("grid_cell").alias(f"{side}_cell"), F.struct("lat_grid", "lon_grid", "speeds", "pings").alias(side)) for side in ("from", "to")]
    moves = cell_transitions_frame(pings, profile).select("from_cell", "to_cell").join(ends[0], "from_cell").join(ends[1], "to_cell")
    n = profile.cells_per_degree
    near = F.lit(True)
    for axis in ("lat_grid", "lon_grid"):
        near &= F.abs(F.round(F.col(f"from.{axis}") * n) - F.round(F.col(f"to.{axis}") * n)) <= 1
    km = great_circle_km(F.col("from.lat_grid"), F.col("from.lon_grid"), F.col("to.lat_grid"), F.col("to.lon_grid"), profile.earth_radius_km)
    speed = F.try_divide(F.col("from.speeds") + F.col("to.speeds"), F.col("from.pings") + F.col("to.pings"))
    return moves.where(near & (speed > 0)).select("from_cell", "to_cell", (km / speed * 3600).alias("seconds"))


def least_times(ways: DataFrame, targets: dict[str, str]) -> DataFrame:
    """The least total time from every cell to each hub over ``ways``: columns hub, grid_cell, travel_seconds.

    ``targets`` maps hubs to their cells. Each hub is one group that holds all ways: eight a cell at most, however many pings there are.
    """

    def nearest_first(own: pa.Table) -> pa.Table:
        into = defaultdict(list)
        for start, end, seconds in zip(*(own[name].to_pylist() for name in ("from_cell", "to_cell", "seconds")), strict=True):
            if start is not None:
                into[end].append((start, seconds))
        times, queue = {}, [(0.0, own["target"][0].as_py())]
        while queue:
            spent, cell = heapq.heappop(queue)
            if cell not in times:
                times[cell] = spent
                for before, seconds in into[cell]:
                    heapq.heappush(queue, (spent + seconds, before))
        return pa.table({"hub": pa.array([own["hub"][0].as_py()] * len(times)), "grid_cell": list(times), "travel_seconds": list(times.values())})

    hubs = [F.struct(F.lit(hub).alias("hub"), F.lit(cell).alias("target")) for hub, cell in targets.items()]
    every = ways.withColumn("at", F.explode(F.array(*hubs))).select("at.*", *ways.columns)
    # A hub that no way leads to still has its own cell.
    alone = ways.sparkSession.createDataFrame(list(targets.items()), "hub string, target string")
    every = every.unionByName(alone, allowMissingColumns=True)
    return every.groupBy("hub").applyInArrow(nearest_first, "hub string, grid_cell string, travel_seconds double")


def hub_travel_times(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """How long a taxi takes from every part of the metropolitan area to each hub, along ways that taxis drive."""
    n = profile.cells_per_degree
    hubs = spark.createDataFrame([(hub.name, hub.lat, hub.lon) for hub in profile.hubs], "hub string, lat double, lon double")
    hubs = hubs.select("hub", grid_cell_id(grid_snap(F.col("lat"), n), grid_snap(F.col("lon"), n)).alias("target"))
    pings = enriched(spark, path, profile, keep_previous=True)
    return least_times(materialize(spark, passages(pings, profile), "passages"), dict(map(tuple, hubs.collect())))


def cut_time(time: Column, kept: int, rest: str) -> Column:
    """A local time cut after ``kept`` characters of its text and filled with ``rest``, whatever the session's zone."""
    return F.concat(F.substring(time.cast("string"), 1, kept), F.lit(rest)).cast("timestamp_ntz")


def released(trips: DataFrame, profile: Profile = DEFAULT_PROFILE, least_vehicles: int = 5) -> DataFrame:
    """Trips as coarse as needed for at least ``least_vehicles`` vehicles to share what is told of each.

    Three levels are tried, each on the trips that the ones before left: hour and cells, hour and provinces, day and
    provinces. What is left then stays unpublished.
    """

    def province(end: str) -> Column:
        return nearest_centre_name(list(centre_distance_columns(F.col(f"{end}_lat"), F.col(f"{end}_lon"), profile).values()), profile)

    hour, day = cut_time(F.col("start_time"), 13, ":00:00"), cut_time(F.col("start_time"), 10, " 00:00:00")
    levels = [(hour, F.col("start_cell"), F.col("end_cell")), (hour, province("start"), province("end")), (day, province("start"), province("end"))]
    told = [F.struct(*[column.alias(name) for name, column in zip(("period_start", "from_place", "to_place"), level, strict=True)]) for level in levels]
    left = trips.select(
        vehicle_key(F.col("vehicle_id")).alias("vehicle"),
        F.floor(F.col("duration_seconds") / 60).alias("minutes"),
        F.floor("distance_km").alias("km"),
        *[level.alias(f"level_{k}") for k, level in enumerate(told, 1)],
    )
    out = None
    for k in range(1, len(levels) + 1):
        left = materialize(trips.sparkSession, left, f"release-level-{k}")
        shared = left.groupBy(f"level_{k}").agg(F.count_distinct("vehicle").alias("vehicles")).where(F.col("vehicles") >= least_vehicles)
        found = left.join(shared, f"level_{k}").select(F.lit(k).alias("level"), f"level_{k}.*", "minutes", "km")
        out = found if out is None else out.unionByName(found)
        left = left.join(shared, f"level_{k}", "left_anti")
    return out


def open_trip_release(spark: SparkSession, path: str, profile: Profile = DEFAULT_PROFILE) -> DataFrame:
    """Completed trips as open data in which no taxi can be traced; written as a table of its own and read back."""
    target = run_dir(spark, "open-trips")
    write_table(released(trips_table(spark, path, profile), profile), target)
    return spark.read.parquet(target)
