"""Graph and clustering jobs against brute-force computations on the same aggregated inputs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from fleetscope.plans import analytics
from fleetscope.profile import DEFAULT_PROFILE


def test_only_pings_inside_a_hub_become_visits(spark):
    hub = DEFAULT_PROFILE.hubs[0]
    near, far = (hub.lat, hub.lon), (hub.lat + 1, hub.lon + 1)
    rows = [(1, *near, *near), (2, *near, *far), (3, *far, *near), (4, *near, None, None), (5, None, None, *near)]
    pings = spark.createDataFrame(rows, "n int, lat double, lon double, prev_lat double, prev_lon double")
    visits = analytics._hub_visits(pings, DEFAULT_PROFILE).where(F.col("hub") == hub.name)
    assert {r["n"]: r["prev_inside"] for r in visits.collect()} == {1: True, 2: False, 4: False}
    assert {r["n"] for r in analytics._hub_visits(pings, DEFAULT_PROFILE).collect()} == {1, 2, 4}
