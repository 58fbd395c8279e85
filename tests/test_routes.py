"""Routes, travel times and the open trip data against plain Python over the same pings and trips."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscope.plans import routes, stages, trips
from fleetscope.plans.analytics import cell_transitions
from fleetscope.profile import DEFAULT_PROFILE


def from_segment(p, a, b):
    length = (b[0] - a[0]) ** 2 + (b[1] - a[1]) ** 2
    t = 0 if not length else max(0, min(1, ((p[0] - a[0]) * (b[0] - a[0]) + (p[1] - a[1]) * (b[1] - a[1])) / length))
    return math.dist(p, (a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1])))


def line(points, most):
    """Kept places by the rule itself: look between two kept ends for the farthest point."""
    if len(points) < 3:
        return list(range(len(points)))
    away = [from_segment(p, points[0], points[-1]) for p in points[1:-1]]
    at = away.index(max(away)) + 1
    if away[at - 1] <= most:
        return [0, len(points) - 1]
    return line(points[: at + 1], most) + [at + k for k in line(points[at:], most)[1:]]


def test_lines_keep_what_the_rule_keeps():
    rng = np.random.default_rng(4)
    for n in (2, 3, 5, 40, 400):
        walk = rng.normal(size=(n, 2)).cumsum(axis=0) * 0.03
        walk[n // 2] = walk[-1] = walk[0]
        assert routes.kept_points(walk[:, 0], walk[:, 1], 0.05).tolist() == line([tuple(p) for p in walk], 0.05)


def test_routes_cover_every_ping_of_each_trip(spark, sf001):
    pings = defaultdict(list)
    for p in stages.metro_pings(spark, sf001).select("vehicle_id", "timestamp", "lat", "lon").collect():
        pings[p.vehicle_id].append(tuple(p[1:]))
    found = defaultdict(list)
    for row in routes.trip_routes(spark, sf001).collect():
        found[row.vehicle_id, row.start_time].append(row)
    expected = trips.trips_table(spark, sf001).collect()
    assert expected and sum(map(len, found.values())) > 2 * len(expected)
    for trip in expected:
        first, last = (trip.start_time, trip.start_lat, trip.start_lon), (trip.end_time, trip.end_lat, trip.end_lon)
        own = [p for p in sorted(pings[trip.vehicle_id]) if first <= p <= last]
        flat = [(6371 * math.radians(lon) * math.cos(math.radians(13.7563)), 6371 * math.radians(lat)) for _, lat, lon in own]
        kept = line(flat, 0.05)
        rows = sorted((r for r in found[trip.vehicle_id, trip.start_time] if first <= (r.timestamp, r.lat, r.lon) <= last), key=lambda r: r.point)
        assert [(r.timestamp, r.lat, r.lon) for r in rows] == [own[k] for k in kept]
        assert [r.dropped for r in rows] == [0, *(b - a - 1 for a, b in zip(kept, kept[1:], strict=False))]
        assert len(rows) + sum(r.dropped for r in rows) == trip.pings


def test_travel_times_match_repeated_relaxation(spark, sf001):
    cells = {}
    for p in stages.located(spark, sf001).select("grid_cell", "lat_grid", "lon_grid", "is_hired", "speed").collect():
        own = cells.setdefault(p.grid_cell, [p.lat_grid, p.lon_grid, []])
        own[2] += [p.speed] * p.is_hired
    ways = {}
    for move in cell_transitions(spark, sf001).collect():
        a, b = cells[move.from_cell], cells[move.to_cell]
        speeds = a[2] + b[2]
        if all(abs(round(a[k] * 100) - round(b[k] * 100)) <= 1 for k in (0, 1)) and sum(speeds) > 0:
            half = math.sin(math.radians(b[0] - a[0]) / 2) ** 2 + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
            ways[move.from_cell, move.to_cell] = 2 * 6371 * math.asin(math.sqrt(half)) / (sum(speeds) / len(speeds)) * 3600
    found = {(row.hub, row.grid_cell): row.travel_seconds for row in routes.hub_travel_times(spark, sf001).collect()}
    expected = {}
    for hub in DEFAULT_PROFILE.hubs:
        times, changed = {f"{round(hub.lat * 100) / 100}_{round(hub.lon * 100) / 100}": 0.0}, True
        while changed:
            changed = False
            for (start, end), seconds in ways.items():
                if end in times and times[end] + seconds < times.get(start, math.inf) - 1e-9:
                    times[start], changed = times[end] + seconds, True
        expected |= {(hub.name, cell): seconds for cell, seconds in times.items()}
    assert ways and found.keys() == expected.keys()
    assert all(found[key] == pytest.approx(seconds, abs=1e-6) for key, seconds in expected.items())


def test_no_released_trip_stands_for_fewer_than_five_vehicles(spark, sf01):
    table = trips.trips_table(spark, sf01)
    table = spark.createDataFrame(table.collect(), table.schema)
    # Made up: trips between two cells by four vehicles and by five, one of them without an id.
    like = table.limit(1)
    names = F.explode(F.array(*[F.lit(name) for name in "abcd"], F.lit(None)))
    extra = like.withColumns({"vehicle_id": names, "start_cell": F.lit("x")}).unionByName(like.withColumns({"vehicle_id": names, "start_cell": F.lit("y")}).where("vehicle_id is not null"))
    every = table.unionByName(extra).unionByName(extra)
    found = Counter(map(tuple, routes.released(every).collect()))
    left, expected = [], Counter()
    places = {(c.title): (c.lat, c.lon) for c in DEFAULT_PROFILE.centres}

    def province(lat, lon):
        return min(places, key=lambda name: math.acos(min(1, math.sin(math.radians(lat)) * math.sin(math.radians(places[name][0])) + math.cos(math.radians(lat)) * math.cos(math.radians(places[name][0])) * math.cos(math.radians(lon - places[name][1])))))

    for t in every.collect():
        hour, ends = t.start_time.replace(minute=0, second=0, microsecond=0), (province(t.start_lat, t.start_lon), province(t.end_lat, t.end_lon))
        left.append((t.vehicle_id, [(hour, t.start_cell, t.end_cell), (hour, *ends), (hour.replace(hour=0), *ends)], (t.duration_seconds // 60, math.floor(t.distance_km))))
    for level in range(3):
        vehicles = defaultdict(set)
        for vehicle, told, _ in left:
            vehicles[told[level]].add(vehicle)
        expected.update((level + 1, *told[level], *figures) for _, told, figures in left if len(vehicles[told[level]]) >= 5)
        left = [trip for trip in left if len(vehicles[trip[1][level]]) < 5]
    assert found == expected
    assert {row[2] for row in found if row[0] == 1} >= {"x"} and not {row[2] for row in found} & {"y"}
