"""Campaign-day calendars.

Each campaign's days are generated with `sequence` + `explode` on the
campaign's own row, so the work is spread with the campaigns (no cross join
with a separate date table).  Saturday and Sunday are weekends, weighted 1.2.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.operators.enrichment import keyed_sample


def _as_date(d: date | str) -> date:
    return d if isinstance(d, date) else date.fromisoformat(d)


def _days(campaigns: DataFrame, first: F.Column, last: F.Column, weekend_factor: float) -> DataFrame:
    rows = campaigns.select(
        "campaign_id",
        F.explode(F.when(first <= last, F.sequence(first, last))).alias("date"),
    )
    weekend = F.dayofweek("date").isin(1, 7)
    return rows.select(
        "campaign_id",
        "date",
        weekend.alias("is_weekend"),
        F.when(weekend, F.lit(weekend_factor)).otherwise(F.lit(1.0)).alias("weight"),
    )


def campaign_calendar(
    campaigns: DataFrame, start: date | str, end: date | str, weekend_factor: float = 1.2
) -> DataFrame:
    """One row per campaigns row and day in [start, end]; start > end is an error."""
    s, e = _as_date(start), _as_date(end)
    if s > e:
        raise ValueError(f"calendar start {s} is after end {e}")
    return _days(campaigns, F.lit(s), F.lit(e), weekend_factor)


def campaign_flight_calendar(
    campaigns: DataFrame, start: date | str, end: date | str, weekend_factor: float = 1.2
) -> DataFrame:
    """Days of each campaign's own flight clipped to [start, end]; an open end
    runs to `end`; an inverted or out-of-span flight gives no rows."""
    s, e = _as_date(start), _as_date(end)
    first = F.greatest(F.col("start_date"), F.lit(s))
    last = F.least(F.coalesce(F.col("end_date"), F.lit(e)), F.lit(e))
    valid = F.col("end_date").isNull() | (F.col("end_date") >= F.col("start_date"))
    return _days(campaigns.where(valid & F.col("start_date").isNotNull()), first, last, weekend_factor)


def sample_campaign_days(
    campaigns: DataFrame, start: date | str, end: date | str, drop: float = 0.1, seed: int = 42
) -> DataFrame:
    """A reproducible sample of campaign-days: each dropped with probability
    `drop` by a draw keyed on (campaign_id, date)."""
    days = campaign_calendar(campaigns, start, end).select("campaign_id", "date")
    return keyed_sample(days, ["campaign_id", "date"], drop=drop, seed=seed)
