"""Physical-plan properties: no nested-loop joins for trailing windows, filters reach the scan,
and no Python in the relational jobs."""

from __future__ import annotations

import pytest

from support import data_dir
from spendlens import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["daily_activity", "customer_profiles", "sector_segments", "tenant_transactions",
                                  "promotion_overlap"])
def test_no_nested_loop_or_cartesian_join(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan


def test_day_range_reaches_the_scan(spark):
    df = jobs.market_transactions(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "card_txns" in line and "PushedFilters" in line]
    assert scan and any("par_dt" in line for line in scan)


@pytest.mark.parametrize("name", ["sector_volumes", "market_transactions", "tenant_statistics",
                                  "competition_statistics", "store_daily_sales"])
def test_relational_jobs_stay_in_the_jvm(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
