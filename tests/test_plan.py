"""Plan shape: the layout is one exchange of the large data, scans are pruned and nothing runs in Python."""

from __future__ import annotations

from fleetscope.operators import clean as C
from fleetscope.plans import stages
from fleetscope.sources.feeds import raw_reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_metro_layout_has_one_large_exchange(spark, sf001):
    plan = plan_of(C.metro_frame(raw_reports(spark, sf001)))
    assert plan.count("REPARTITION_BY_COL") == 1
    assert not any(node in plan for node in PYTHON_NODES)
    # The feeds are read with only the columns the cleaning needs (no fw2 diagnostics).
    assert "status_text" not in plan and "hdop" not in plan


def test_step_jobs_have_no_python(spark, sf001):
    for job in (stages.ping_steps, stages.vehicle_day_stats, stages.hub_features):
        assert not any(node in plan_of(job(spark, sf001)) for node in PYTHON_NODES)
