"""The command-line entry point."""

import pytest

from clickyield.__main__ import available_jobs, main
from support import data_dir


def test_lists_every_job():
    names = available_jobs()
    assert {"partner_performance", "ingest_click_log", "stream_click_counts"} <= set(names)


def test_writes_result(spark, tmp_path):
    out = str(tmp_path / "perf")
    assert main(["top_partners_by_revenue", data_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() == 10


def test_stores_a_warehouse_and_reports_a_period_of_it(spark, tmp_path):
    warehouse, out = str(tmp_path / "warehouse"), str(tmp_path / "trend")
    assert main(["ingest_click_log", data_dir("sf0.001"), "--target", warehouse]) == 0
    period = ["--start", "2026-03-01", "--end", "2026-03-07", "--verticals", "Tech", "Home", "Beauty"]
    assert main(["period_daily_trend", warehouse, *period, "--output", out]) == 0
    days = [str(r.date) for r in spark.read.parquet(out).collect()]
    assert days and min(days) >= "2026-03-01" and max(days) <= "2026-03-07"


def test_rejects_options_that_a_job_lacks():
    with pytest.raises(SystemExit):
        main(["overall_kpis", data_dir("sf0.001"), "--start", "2026-03-01"])
