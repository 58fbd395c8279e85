"""Nearest vacant taxis, joint runs, the activity map and waiting times, against plain Python over the same pings."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from fleetscope.operators.clean import LAYOUT, PING_KEY
from fleetscope.plans import maps, stages, trips
from fleetscope.plans.analytics import trajectory_resample_1min
from fleetscope.sources.storage import laid_out


def km(lat1, lon1, lat2, lon2):
    a = math.sin(math.radians(lat2 - lat1) / 2) ** 2
    a += math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, a)))


@pytest.fixture(scope="module")
def trajectories(spark, sf001):
    """Pings of each vehicle in order, with every feature."""
    found = defaultdict(list)
    for ping in stages.enriched(spark, sf001).collect():
        found[ping.vehicle_id].append(ping)
    return {vehicle: sorted(own, key=lambda p: (p.local_s, p.lat, p.lon)) for vehicle, own in found.items()}


def runs(minutes):
    """Joint runs by comparing all vehicles of every minute."""
    by_minute, own = defaultdict(list), defaultdict(dict)
    for vehicle, minute, lat, lon in minutes:
        if vehicle is not None:
            by_minute[minute].append((vehicle, lat, lon))
            own[vehicle][minute] = lat, lon
    together = defaultdict(dict)
    for minute, present in by_minute.items():
        for a in present:
            for b in present:
                if a[0] < b[0] and km(*a[1:], *b[1:]) <= 0.2:
                    together[a[0], b[0]][minute] = km(*a[1:], *b[1:])
    out = set()
    for (a, b), apart in together.items():
        for first in apart:
            if first - timedelta(minutes=1) in apart:
                continue
            run = [first]
            while run[-1] + timedelta(minutes=1) in apart:
                run.append(run[-1] + timedelta(minutes=1))
            if len(run) >= 10 and max(km(*own[a][first], *own[a][m]) for m in run) >= 1:
                out.add((a, b, first, run[-1], len(run), round(max(apart[m] for m in run), 9)))
    return out


def test_every_ping_lies_in_one_area_that_is_just_small_enough(spark, sf001, trajectories):
    pings = [p for own in trajectories.values() for p in own]
    frame = stages.metro(spark, sf001)
    for most in (1000, 20):
        areas = maps.activity_quarters(frame, most_pings=most).collect()
        place = {(a.depth, a.area_y, a.area_x): a for a in areas}
        held, hired, vehicles, sums = Counter(), Counter(), defaultdict(set), Counter()
        for p in pings:
            y = min(4095, math.floor((p.lat - 13.4) / 0.8 * 4096))
            x = min(4095, math.floor((p.lon - 100.0) / 0.9 * 4096))
            keys = [(depth, y >> 12 - depth, x >> 12 - depth) for depth in range(13)]
            sums.update(keys)
            (own,) = [key for key in keys if key in place]
            held[own] += 1
            hired[own] += p.is_hired
            vehicles[own].add(p.vehicle_id)
            assert place[own].south - 1e-9 <= p.lat <= place[own].north + 1e-9 and place[own].west - 1e-9 <= p.lon <= place[own].east + 1e-9
        assert held == {key: area.pings for key, area in place.items()}
        for (depth, y, x), area in place.items():
            assert area.pings <= most or depth == 12
            assert depth == 0 or sums[depth - 1, y >> 1, x >> 1] > most
            assert area.vehicles == len(vehicles[depth, y, x]) and area.hired_share == pytest.approx(hired[depth, y, x] / area.pings)


def test_waiting_times_match_a_walk_along_each_trajectory(spark, sf001, trajectories):
    searches = defaultdict(list)
    for own in trajectories.values():
        for i, first in enumerate(own):
            if first.trip_end != 1:
                continue
            end, hired = first.local_s, False
            for ping in own[i + 1 :]:
                if ping.for_hire_light != 1 or ping.time_diff_seconds > 1800:
                    if ping.for_hire_light == 0 and ping.time_diff_seconds <= 1800:
                        end, hired = ping.local_s, True
                    break
                end = ping.local_s
            searches[first.area_type, first.time_of_day].append((end - first.local_s, hired))
    expected = {}
    for group, found in searches.items():
        left = 1.0
        for seconds in sorted({length for length, hired in found if hired}):
            at_risk, hires = sum(length >= seconds for length, _ in found), found.count((seconds, True))
            left *= 1 - hires / at_risk
            expected[(*group, seconds)] = (at_risk, hires, pytest.approx(left, abs=1e-12))
    assert {tuple(row[:3]): tuple(row[3:]) for row in trips.hire_waiting_curve(spark, sf001).collect()} == expected and expected
