"""Jobs over the processed table and searches for the next hire, against plain Python over the same pings."""

from __future__ import annotations

from collections import defaultdict

import pytest

from fleetscope.plans import stages, trips


def test_searches_match_a_walk_along_each_trajectory(spark, sf001):
    columns = ("vehicle_id", "local_s", "lat", "lon", "trip_start", "trip_end", "time_diff_seconds", "distance_traveled_km", "grid_cell", "time_of_day")
    pings = sorted(stages.enriched(spark, sf001).select(*columns).collect(), key=lambda p: (p.vehicle_id is None, p.vehicle_id or "", *p[1:4]))
    expected, first, vehicle = defaultdict(list), None, object()
    for p in pings:
        if p.vehicle_id != vehicle:
            first, vehicle = None, p.vehicle_id
        if first is not None:
            km, longest = km + p.distance_traveled_km, max(longest, p.time_diff_seconds)
        if p.trip_start == 1 and first is not None and longest <= 1800:
            expected[first.grid_cell, first.time_of_day].append((p.local_s - first.local_s, km))
        if p.trip_start == 1 or p.trip_end == 1:
            first, km, longest = (p if p.trip_end == 1 else None), 0.0, 0
    found = {(r.grid_cell, r.time_of_day): r for r in trips.search_after_dropoff(spark, sf001).collect()}
    assert found.keys() == expected.keys() and found
    for key, own in expected.items():
        assert found[key].searches == len(own)
        assert found[key].mean_seconds == pytest.approx(sum(s for s, _ in own) / len(own))
        assert found[key].mean_empty_km == pytest.approx(sum(km for _, km in own) / len(own))
