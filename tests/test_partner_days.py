"""Forecasts, stored reach, anomalies and journeys on small cases and by their laws."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickyield.operators import clicks as clk
from clickyield.operators import partner_days as pd_
from clickyield.operators import reach
from clickyield.operators.enrichment import simulate_conversions
from clickyield.operators.journeys import journey_attribution
from clickyield.plans import jobs
from clickyield.sources.tables import read_click_log
from clickyield.sources.versions import read_tables
from clickyield.sources.warehouse import Warehouse, read_raw_warehouse
from support import data_dir

DAY = dt.date(2026, 1, 1)


@pytest.mark.parametrize("folder, bound", [("sf0.001", 1.1), ("sf0.01", 1.1), ("odd", 1.1), ("sf0.1", 0.9)])
def test_forecast_beats_last_months_revenue(spark, folder, bound):
    rows = jobs.forecast_partner_revenue(spark, data_dir(folder)).collect()
    assert all(np.isfinite([r.backtest_revenue, r.next_revenue]).all() for r in rows)
    error = lambda c: sum(abs(r.actual_revenue - r[c]) for r in rows)
    assert error("backtest_revenue") <= bound * error("previous_revenue")


def test_backtest_sees_no_later_data(spark):
    wh = read_raw_warehouse(spark, data_dir("sf0.01"))
    last = wh.traffic.agg(F.max("date")).first()[0]
    cut = last - dt.timedelta(days=28)
    changed = Warehouse(
        wh.partners, wh.campaigns,
        wh.traffic.where((F.col("date") <= cut) | (F.col("date") == last)).withColumn("clicks", F.when(F.col("date") > cut, 1).otherwise(F.col("clicks"))),
        wh.conversions.where(F.col("date") <= cut),
    )
    backtests = lambda w: {r.partner_id: r.backtest_revenue for r in pd_.forecast_revenue(w).collect()}
    before, after = backtests(wh), backtests(changed)
    assert before.keys() == after.keys() and all(after[p] == pytest.approx(v, rel=1e-12) for p, v in before.items())


def test_forecast_of_an_empty_warehouse_is_zero(spark):
    wh = read_raw_warehouse(spark, data_dir("sf0.001"))
    empty = Warehouse(wh.partners, wh.campaigns, wh.traffic.limit(0), wh.conversions.limit(0))
    assert {tuple(r)[1:] for r in pd_.forecast_revenue(empty).collect()} == {(0.0, 0.0, 0.0, 0.0)}


def test_anomalies_need_a_full_baseline_and_some_deviation(spark):
    values = {1: [5.0] * 28 + [900.0] + [5.0] * 3, 2: [1.0, 2.0] * 13 + [900.0], 3: [1.0, 2.0] * 14 + [60.0, 1.0], 4: [0.1] * 40}
    rows = [(p, DAY + dt.timedelta(days=i), v, 0.0) for p, own in values.items() for i, v in enumerate(own)]
    days = spark.createDataFrame(rows, "partner_id long, date date, clicks double, revenue double")
    got = pd_.daily_anomalies(days).collect()
    assert [(r.partner_id, r.date, r.metric, r.value) for r in got] == [(3, DAY + dt.timedelta(days=28), "clicks", 60.0)]
    assert got[0].z == pytest.approx((60 - 1.5) / np.std([1, 2] * 14, ddof=1))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_rolling_reach_is_within_its_error(spark, tmp_path, folder):
    root = data_dir(folder)
    got = {(r.utm_source, r.date): r for r in jobs.rolling_source_reach(spark, root, str(tmp_path)).collect()}
    clean = clk.clean_clicks(read_click_log(spark, root), ["utm_source", "user_id"]).where("utm_source is not null and date is not null")
    users, clicks = {}, {}
    for r in clean.collect():
        clicks[r.utm_source, r.date] = clicks.get((r.utm_source, r.date), 0) + 1
        users.setdefault((r.utm_source, r.date), set()).add(r.user_id)
    assert {k: r.clicks for k, r in got.items()} == clicks
    close = 0
    for (source, day), r in got.items():
        period = [users.get((source, day - dt.timedelta(days=i)), set()) for i in range(28)]
        exact = len(set().union(*period) - {None})
        assert abs(r.users_28 - exact) <= max(2, 0.1 * exact)
        close += abs(r.users_28 - exact) <= max(1, 0.05 * exact)
    assert close >= 0.95 * len(got)
    stored = read_tables(spark, str(tmp_path))["source_reach"]
    march = {r.utm_source: r for r in reach.period_reach(stored, "2026-03-01", "2026-03-31").collect()}
    assert sum(r.clicks for r in march.values()) == sum(n for (_, d), n in clicks.items() if d.month == 3)


def test_journeys_against_a_plain_walk(spark):
    """Made-up shoppers: one very busy, ties in time, unknown ones, and nobody's source."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(6000):
        user = [None, "busy", "busy", f"u{rng.integers(40)}"][rng.integers(4)]
        time = dt.datetime(2026, 1, 1) + dt.timedelta(minutes=30 * int(rng.integers(200)))
        source = [None, "a", "b", "c"][rng.integers(4)]
        rows.append((i, user, source, float(rng.integers(1, 90)), None if i % 50 == 0 else time))
    clicks = spark.createDataFrame(rows, "click_id long, user_id string, utm_source string, product_price double, event_time timestamp_ntz")
    want = {}
    credit = lambda source, **more: [want.setdefault(source, dict.fromkeys(COLUMNS, 0.0)).update({k: want[source][k] + v}) for k, v in more.items()]
    journeys = {}
    timed = simulate_conversions(clicks.where("event_time is not null")).orderBy("event_time", "click_id").collect()
    for r in timed:
        path = journeys.setdefault(r.user_id or r.click_id, [])
        path.append(r.utm_source)
        if r.is_converted:
            paid = float(r.revenue)
            credit(path[0], first_touch_revenue=paid)
            credit(path[-1], last_touch_revenue=paid, sales=1)
            for source in path:
                credit(source, linear_revenue=paid / len(path), touches=1)
            path.clear()
    got = {r.utm_source: r.asDict() for r in journey_attribution(clicks).collect()}
    assert got.keys() == want.keys()
    assert all(got[s][c] == pytest.approx(want[s][c]) for s in want for c in COLUMNS)


COLUMNS = ["touches", "sales", "first_touch_revenue", "last_touch_revenue", "linear_revenue"]
