"""Every job with reference SQL returns what the SQL states, on the small
data and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from clickyield.plans import jobs
from clickyield.plans.reference_sql import reference_sql
from support import compare, data_dir, run_duckdb

STREAMING = {"stream_click_counts", "stream_daily_conversions", "stream_hourly_source_clicks", "stream_click_quarantine"}


def _job(name):
    if name in STREAMING:
        from clickyield.streaming import jobs as stream_jobs

        return getattr(stream_jobs, name)
    return getattr(jobs, name)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, name, folder):
    root = data_dir(folder)
    got = _job(name)(spark, root)
    want = run_duckdb(reference_sql()[name], root)
    assert compare(got, want) == []
