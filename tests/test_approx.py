"""Approximate and sampling jobs against exact figures computed by brute force on the same rows."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from fleetscope.operators.clean import vehicle_key
from fleetscope.plans import analytics, audit, stages, trips


def test_distinct_vehicle_estimates_are_close(spark, sf01):
    est = analytics.approx_distinct_vehicles_per_cell(spark, sf01)
    exact = (
        stages.enriched(spark, sf01)
        .groupBy("grid_cell", "date_only")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("vehicle_id").alias("exact"))
    )
    rows = est.join(exact, ["grid_cell", "date_only"], "full").collect()
    assert rows
    for r in rows:
        assert r["pings"] == r["n"]
        assert abs(r["approx_vehicles"] - r["exact"]) <= max(2, 0.05 * r["exact"])


def _rank_ok(values, v, q):
    values = sorted(values)
    n = len(values)
    first = values.index(v) + 1
    last = n - values[::-1].index(v)
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in range(first, last + 1))


def test_speed_quantiles_have_valid_ranks(spark, sf01):
    moving = stages.enriched(spark, sf01).where("is_moving = 1").select("area_type", "hour", "speed").collect()
    groups = {}
    for r in moving:
        groups.setdefault((r["area_type"], r["hour"]), []).append(r["speed"])
    for r in analytics.approx_speed_quantiles_by_area(spark, sf01).collect():
        values = groups[(r["area_type"], r["hour"])]
        assert r["moving_pings"] == len(values)
        assert _rank_ok(values, r["p50_speed"], 0.5) and _rank_ok(values, r["p85_speed"], 0.85)


def test_trip_duration_quantiles_have_valid_ranks(spark, sf01):
    table = trips.trips_table(spark, sf01).select(F.hour("start_time").alias("h"), "duration_seconds").collect()
    groups = {}
    for r in table:
        groups.setdefault(r["h"], []).append(r["duration_seconds"])
    for r in trips.trip_duration_percentiles(spark, sf01).collect():
        values = groups[r["hour"]]
        assert r["trips"] == len(values)
        assert _rank_ok(values, r["p50_seconds"], 0.5) and _rank_ok(values, r["p90_seconds"], 0.9)


def _bound(n_total, fraction=0.1):
    return 4 * math.sqrt(fraction * (1 - fraction) * n_total) + 1


def test_row_sample_size_and_determinism(spark, sf01):
    full = audit._sample_input(spark, sf01, stages.DEFAULT_PROFILE)
    sample = audit.sample_pings(spark, sf01)
    n, k = full.count(), sample.count()
    assert abs(k - 0.1 * n) <= _bound(n)
    per_folder_full = dict(full.groupBy("date").count().collect())
    for folder, kept in sample.groupBy("date").count().collect():
        assert abs(kept - 0.1 * per_folder_full[folder]) <= _bound(per_folder_full[folder])
    again = audit.sample_pings(spark, sf01)
    assert sample.exceptAll(again).count() == 0 and again.exceptAll(sample).count() == 0
    assert sample.exceptAll(full).count() == 0


def test_vehicle_sample_keeps_whole_histories(spark, sf01):
    full = audit._sample_input(spark, sf01, stages.DEFAULT_PROFILE).withColumn("_v", vehicle_key(F.col("vehicle_id")))
    sample = audit.sample_vehicles(spark, sf01).withColumn("_v", vehicle_key(F.col("vehicle_id")))
    chosen = sample.select("_v").distinct()
    v_all = full.select("_v").distinct().count()
    k = chosen.count()
    assert abs(k - 0.1 * v_all) <= _bound(v_all)
    assert full.join(chosen, "_v").count() == sample.count()


def test_daily_sketches_merge_into_weekly_estimates(spark, sf01):
    pings = stages.located(spark, sf01)
    daily = analytics.cell_day_vehicle_sketches(pings)
    week = F.date_trunc("week", F.col("date_only")).alias("week")
    merged = daily.groupBy("grid_cell", week).agg(
        F.hll_sketch_estimate(F.hll_union_agg("vehicle_sketch")).alias("approx")
    )
    exact = pings.groupBy("grid_cell", week).agg(F.count_distinct("vehicle_id").alias("exact"))
    rows = merged.join(exact, ["grid_cell", "week"]).collect()
    assert rows
    for r in rows:
        assert abs(r["approx"] - r["exact"]) <= max(2, 0.05 * r["exact"])


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    rows = []
    try:
        for size in ("128m", "20k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows.append(sorted(map(repr, audit.sample_pings(spark, sf001).collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows[0] == rows[1]
