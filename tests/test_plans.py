"""Plan checks: no Python evaluation, no Cartesian product, no single-partition window."""

import os

import pytest

from spanline import jobs
from spanline.plans.daily import DailyRun
from spanline.sources.tables import CrewTables

STAGES = ["status_periods", "full_schedule", "protected_periods", "prospective_rest", "reserve_availability"]
JOBS = ["open_demand", "status_coalesce", "status_gaps", "maximal_periods", "status_overlap_pair_counts",
        "requests_overlapping_reserve", "shifts_within_reserve", "status_trip_conflicts",
        "hourly_reserve_headcount", "late_status_rerun_dates", "array_flatten", "profile_json_parse"]


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, data_dir, name):
    check_plan(name, getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))


@pytest.mark.parametrize("name", STAGES)
def test_stage_plan_shape(spark, data_dir, name):
    """The stage's own work, with the stages before it read from their tables."""

    class StageLeftOpen(DailyRun):
        def _keep(self, df, stage):
            return df if stage == name else super()._keep(df, stage)

    run = StageLeftOpen(spark, CrewTables(spark, os.path.join(data_dir, "sf0.001")), jobs.DEFAULT_RULES)
    df = getattr(run, name)
    assert "Join" in df._jdf.queryExecution().executedPlan().toString() or name == "protected_periods"
    check_plan(name, df)


def check_plan(name, df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "SinglePartition"):
        assert bad not in plan, f"{name}: {bad}"
