"""Stored pings keep their layout: with default settings no later step shuffles the full rows again."""

from __future__ import annotations

import re

import pytest

from fleetscope.operators import clean
from fleetscope.plans import stages, trips
from fleetscope.sources.feeds import raw_reports


def row_shuffles(df) -> list[str]:
    """Exchanges of the final plan that carry ungrouped pings: no aggregate lies between them and the stored table."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines()
    depth = [len(re.match(r"[\s:+\-]*", line).group()) for line in plan]
    found = []
    for at, line in enumerate(plan):
        if " Exchange hashpartitioning" in line:
            below = []
            for later in range(at + 1, len(plan)):
                if depth[later] <= depth[at]:
                    break
                below.append(plan[later])
            if not any("Aggregate" in step for step in below):
                found.append(line)
    return found


@pytest.mark.parametrize("job", [stages.ping_steps, stages.vehicle_day_stats, trips.driver_shift_sessions])
def test_no_second_shuffle_of_the_rows(spark, sf001, job):
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert row_shuffles(job(spark, sf001)) == []


def test_metro_pings_are_shuffled_once_to_be_stored(spark, sf001, monkeypatch):
    stored, store = [], clean.laid_out
    monkeypatch.setattr(clean, "laid_out", lambda *args, **more: stored.append(more) or store(*args, **more))
    table = clean.stored_metro(raw_reports(spark, sf001))
    assert stored == [{"placed": True}]
    assert len(table.inputFiles()) <= int(spark.conf.get("spark.sql.shuffle.partitions"))
