"""Physical-plan properties: no Python evaluation, filters reach the scans,
and click deduplication is a hash aggregate (never a sort)."""

import pytest

from clickyield.operators import clicks as clk
from clickyield.plans import jobs
from clickyield.sources.tables import read_click_log
from support import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", [
    "partner_performance", "overall_kpis", "period_partner_performance", "quality_report", "daily_traffic",
    "daily_conversions", "attach_campaign_id", "read_click_files", "approx_source_reach", "segment_summary",
])
def test_no_python_in_plans(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_period_filters_reach_the_scans(spark):
    df = jobs.period_partner_performance(spark, data_dir("sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2026-02-01), LessThanOrEqual(date,2026-03-31)" in plan
    assert "In(vertical, [Home,Tech])" in plan


def test_dedupe_is_a_hash_aggregate(spark):
    plan = _plan(clk.clean_clicks(read_click_log(spark, data_dir("sf0.001"))))
    assert "SortAggregate" not in plan and "HashAggregate" in plan


BATCH_JOBS = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__ and "_csv" not in n]  # those read CSV files
NEVER = ("SortAggregate", "CartesianProduct", "BroadcastNestedLoopJoin") + PYTHON_NODES


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_plans_avoid_sorts_cross_joins_and_python(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [node for node in NEVER if node in plan]


@pytest.mark.parametrize("name, unread", [
    ("approx_top_sources", ["landing_url", "user_id", "product_price"]),
    ("click_dates", ["landing_url", "utm_source", "product_price"]),
    ("approx_source_reach", ["landing_url", "product_price", "utm_campaign"]),
    ("conversion_propensity", ["landing_url", "utm_source", "session_id"]),
])
def test_click_jobs_read_only_needed_columns(spark, name, unread):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and not any(col in line for line in scans for col in unread)
