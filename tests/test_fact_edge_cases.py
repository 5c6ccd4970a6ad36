"""A small hand-built warehouse covering the fact's join repetition,
division by zero, orphans and the quality checks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickyield.operators import fact as fct
from clickyield.operators import kpis
from clickyield.operators import quality as qa
from clickyield.sources.warehouse import Warehouse, type_warehouse

INF = float("inf")
D = dt.date


@pytest.fixture(scope="module")
def wh(spark):
    partners = spark.createDataFrame(
        [(1, "alpha", "Tech"), (2, "beta", "Home"), (3, "gamma", "Tech"), (4, "delta", "Beauty"), (5, "omega", "Finance")],
        "partner_id bigint, partner_name string, vertical string",
    )
    campaigns = spark.createDataFrame(
        [(10, 1, "spring", "A"), (20, 2, "spring", "A"), (30, 3, "summer", "B"), (40, 4, "fall", "B"), (50, 5, "winter", "A")],
        "campaign_id bigint, partner_id bigint, campaign_name string, landing_page_variant string",
    )
    traffic = spark.createDataFrame(
        [
            (10, D(2024, 1, 1), "Mobile", "social", 100, 3),
            (10, D(2024, 1, 1), "Desktop", "email", 100, 1),
            (20, D(2024, 1, 2), "Mobile", "social", 50, 5),
            (30, D(2024, 1, 2), None, "email", 2, 4),
            (40, D(2024, 1, 3), "Tablet", "social", 200, 10),
            (50, D(2024, 1, 3), "Mobile", "email", 100, 2),
            (99, D(2024, 1, 3), "Mobile", "email", 10, 1),
        ],
        "campaign_id bigint, date date, device_type string, channel string, impressions bigint, clicks bigint",
    )
    conversions = spark.createDataFrame(
        [
            (10, D(2024, 1, 1), 1, 100.0, 20.0),
            (30, D(2024, 1, 2), 1, 50.0, 0.0),
            (40, D(2024, 1, 3), 2, 80.0, 40.0),
            (50, D(2024, 1, 3), 1, -30.0, 10.0),
            (20, D(2024, 1, 9), 1, 70.0, 7.0),
        ],
        "campaign_id bigint, date date, orders bigint, revenue double, commission_paid double",
    )
    return type_warehouse(Warehouse(partners, campaigns, traffic, conversions))


def test_fact_repeats_conversions_and_drops_orphans(wh):
    fact = fct.build_fact(wh)
    rows = fact.collect()
    assert len(rows) == 6
    alpha = [r for r in rows if r.partner_name == "alpha"]
    assert [float(r.revenue) for r in alpha] == [100.0, 100.0]
    assert float(sum(r.revenue for r in rows)) == 300.0


def test_click_share_splits_by_clicks(wh):
    rows = fct.build_fact_click_share(wh).collect()
    alpha = sorted(r.revenue for r in rows if r.partner_name == "alpha")
    assert alpha == [25.0, 75.0]
    assert sum(r.revenue for r in rows) == 200.0


@pytest.mark.parametrize("shape", ["rows", "rollup"])
def test_overall_kpis(wh, shape):
    fact = fct.build_fact(wh) if shape == "rows" else fct.fact_rollup(wh)
    r = kpis.overall_kpis(fact).first()
    assert (r.impressions, r.clicks, r.orders, r.revenue, r.commission_paid) == (552, 25, 6, 300.0, 90.0)
    assert r.conversion_rate == pytest.approx(0.24)
    assert (r.epc, r.aov) == (12.0, 50.0)
    assert r.roi == pytest.approx(7 / 3)


def test_campaigns_merge_by_name_and_variant(wh):
    rows = {(r.campaign_name, r.landing_page_variant): r for r in kpis.campaign_performance(fct.fact_rollup(wh)).collect()}
    assert len(rows) == 4
    spring = rows[("spring", "A")]
    assert (spring.clicks, spring.revenue) == (9, 200.0)
    assert "aov" not in kpis.campaign_performance(fct.fact_rollup(wh)).columns


def test_variants(wh):
    rows = {r.landing_page_variant: r for r in kpis.variant_performance(fct.fact_rollup(wh)).collect()}
    assert (rows["A"].clicks, rows["A"].orders, rows["A"].revenue) == (11, 3, 170.0)
    assert (rows["B"].clicks, rows["B"].orders, rows["B"].revenue) == (14, 3, 130.0)


def test_quality_checks(wh):
    fact = fct.build_fact(wh)
    counts = qa.quality_counts(fact).first()
    assert (counts.clicks_exceed_impressions, counts.negative_money, counts.missing_values, counts.revenue_outliers) == (1, 1, 1, 0)
    report = qa.quality_report(fact).orderBy("check_order").collect()
    assert [r.check for r in report] == ["clicks_exceed_impressions", "negative_money", "missing_values"]
    keys = {r.check: r.n for r in qa.check_keys(wh).collect()}
    assert keys["orphan_traffic"] == 1 and keys["orphan_conversions"] == 0


def test_row_counts_and_gap(wh):
    counts = {r.table: r.n_rows for r in fct.row_counts(wh, fct.fact_rollup(wh)).collect()}
    assert counts == {"traffic": 7, "conversions": 5, "fact": 6}
    gap = fct.attribution_gap(wh).first()
    assert (gap.source_orders, gap.unmatched_orders, gap.fact_orders) == (6, 1, 6)
    assert (gap.source_revenue, gap.unmatched_revenue, gap.fact_revenue) == (270.0, 70.0, 300.0)


def test_filters(wh):
    fact = fct.build_fact(wh)
    assert fct.filter_dates(fact, "2024-01-02", "2024-01-02").count() == 2
    assert fct.filter_dates(fact, "2024-01-03", "2024-01-01").count() == 0
    assert fct.filter_verticals(fact, ["Tech"]).count() == 3
    assert fct.filter_verticals(fact, []).count() == 0
    b = fct.date_bounds(fact).first()
    assert (b.min_date, b.max_date) == (D(2024, 1, 1), D(2024, 1, 3))


def test_empty_fact(spark, wh):
    empty = fct.build_fact(wh).where(F.lit(False))
    r = kpis.overall_kpis(empty).first()
    assert (r.impressions, r.clicks, r.orders, r.revenue, r.roi) == (0, 0, 0, 0.0, 0.0)
    assert kpis.partner_performance(empty).count() == 0
    b = fct.date_bounds(empty).first()
    assert b.min_date is None and b.max_date is None
    assert [r.severity for r in qa.quality_report(empty).collect()] == ["PASSED"]
