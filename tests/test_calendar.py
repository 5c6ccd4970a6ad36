"""Campaign calendars and reproducible campaign-day sampling."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickyield.operators import calendar as cal


@pytest.fixture(scope="module")
def campaigns(spark):
    rows = [
        (1, dt.date(2025, 12, 1), None),  # open-ended, started before the span
        (2, dt.date(2026, 6, 29), dt.date(2026, 7, 15)),  # runs past the span
        (3, dt.date(2026, 3, 10), dt.date(2026, 3, 1)),  # inverted flight
        (4, dt.date(2026, 8, 1), dt.date(2026, 8, 31)),  # outside the span
    ]
    return spark.createDataFrame(rows, "campaign_id bigint, start_date date, end_date date")


def test_calendar_covers_span_with_weekends(campaigns):
    days = cal.campaign_calendar(campaigns, "2026-01-01", "2026-01-07").where("campaign_id = 1").orderBy("date").collect()
    assert len(days) == 7
    weekend = {d.date.isoformat(): (d.is_weekend, d.weight) for d in days}
    assert weekend["2026-01-03"] == (True, 1.2) and weekend["2026-01-04"] == (True, 1.2)
    assert weekend["2026-01-05"] == (False, 1.0)


def test_calendar_rejects_inverted_range(campaigns):
    with pytest.raises(ValueError):
        cal.campaign_calendar(campaigns, "2026-02-01", "2026-01-01")


def test_flight_calendar_clips_to_span(campaigns):
    counts = {r.campaign_id: r["count"] for r in
              cal.campaign_flight_calendar(campaigns, "2026-01-01", "2026-06-30").groupBy("campaign_id").count().collect()}
    assert counts == {1: 181, 2: 2}


def test_sample_is_independent_of_partitioning(campaigns):
    a = cal.sample_campaign_days(campaigns, "2026-01-01", "2026-06-30")
    b = cal.sample_campaign_days(campaigns.repartition(7).sortWithinPartitions(F.rand(3)), "2026-01-01", "2026-06-30")
    assert sorted(a.collect()) == sorted(b.collect())
    total = cal.campaign_calendar(campaigns, "2026-01-01", "2026-06-30").count()
    assert 0.85 * total < a.count() < 0.95 * total
