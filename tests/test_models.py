"""Statistical jobs against brute-force pandas computations and held-out checks."""

from __future__ import annotations

import math


from fleetscope.plans import models, stages


def test_anomaly_scores_match_pandas(spark, sf001):
    days = models.vehicle_day_features(stages.enriched(spark, sf001)).toPandas()
    feats = list(models.ANOMALY_FEATURES)
    z = days[feats].copy()
    for c in feats:
        g = days.groupby("date_only")[c]
        std = g.transform(lambda s: s.std(ddof=0))
        z[c] = ((days[c] - g.transform("mean")) / std).where(std > 0, 0.0)
    days["score"] = (z.pow(2).sum(axis=1) / len(feats)).pow(0.5)
    days["key"] = days["vehicle_id"].fillna("\0")
    want = days.groupby("key")["score"].agg(["count", "mean", "max"])
    got = models.anomaly_scores(models.vehicle_day_features(stages.enriched(spark, sf001))).toPandas()
    got["key"] = got["vehicle_id"].fillna("\0")
    got = got.set_index("key")
    assert len(got) == len(want)
    for key, row in want.iterrows():
        assert got.loc[key, "days"] == row["count"]
        assert math.isclose(got.loc[key, "mean_score"], row["mean"], rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(got.loc[key, "max_score"], row["max"], rel_tol=1e-9, abs_tol=1e-12)


def test_classifier_beats_chance_on_held_out_vehicles(spark, sf01):
    row = models.hired_classifier_evaluation(spark, sf01).first()
    assert row["test_rows"] > 0
    assert row["accuracy"] > row["majority_accuracy"] + 0.1 and row["auc"] > 0.8
    missing = models.hired_state_classifier(spark, sf01)
    assert missing.count() == models.pilot_pings(spark, sf01).where("for_hire_light is null").count() > 0


def test_forecast_lags_are_counts_of_earlier_hours(spark):
    # Made up: one cell with regular pickups, one with a single pickup at a far-off time of a broken clock.
    rows = [("a", h, 1 + h % 3) for h in range(0, 2000, 5)] + [("b", 2_700_000, 4)]
    counts = spark.createDataFrame(rows, "grid_cell string, h long, pickups long")
    seen = {(cell, h): n for cell, h, n in rows}
    frame = models.forecast_frame(counts, 1500, 1700).toPandas()
    assert len(frame) == 2 * 201
    for row in frame.itertuples():
        for lag, value in ((0, row.pickups), (1, row.lag_1h), (24, row.lag_24h), (168, row.lag_168h)):
            assert value == seen.get((row.grid_cell, row.h - lag), 0)


def test_forecast_covers_every_cell_and_beats_last_week(spark, sf001):
    counts = models.hourly_pickups(stages.enriched(spark, sf001))
    forecast = models.demand_forecast_cells(spark, sf001).toPandas()
    cells = counts.select("grid_cell").distinct().count()
    assert (forecast.groupby("hour_start").size() == cells).all()
    assert forecast["hour_start"].nunique() == 7 * 24 + 1
    known = forecast[forecast["actual_pickups"].notna()]
    actual = known["actual_pickups"].astype(float)
    assert ((known["forecast_pickups"] - actual) ** 2).mean() < ((known["baseline_pickups"] - actual) ** 2).mean()
