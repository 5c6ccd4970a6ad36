"""Report figures on a warehouse rebuilt to give the published sample
report's totals: four partners with sales and 62 without."""

import datetime as dt

import pytest

from clickyield.operators import fact as fct
from clickyield.operators import kpis
from clickyield.plans import report as rpt
from clickyield.sources.warehouse import Warehouse, type_warehouse

SALES = [("reddit", 12, 79.95, 22.91), ("pinterest", 13, 59.99, 14.52), ("tiktok", 6, 25.99, 6.84), ("anker", 2, 25.99, 5.25)]
NO_SALES = ["allbirds", "amazon", "apple"] + [f"shop{i:02d}" for i in range(59)]


@pytest.fixture(scope="module")
def rollup(spark):
    names = [s[0] for s in SALES] + NO_SALES
    day = dt.date(2026, 1, 4)
    partners = spark.createDataFrame([(i + 1, n, "Tech") for i, n in enumerate(names)], "partner_id bigint, partner_name string, vertical string")
    campaigns = spark.createDataFrame([(i + 1, i + 1, "main", "A") for i in range(len(names))],
                                      "campaign_id bigint, partner_id bigint, campaign_name string, landing_page_variant string")
    clicks = [s[1] for s in SALES] + [1] * len(NO_SALES)
    traffic = spark.createDataFrame([(i + 1, day, "Mobile", "Social", 1000, c) for i, c in enumerate(clicks)],
                                    "campaign_id bigint, date date, device_type string, channel string, impressions bigint, clicks bigint")
    conversions = spark.createDataFrame([(i + 1, day, 1, s[2], s[3]) for i, s in enumerate(SALES)],
                                        "campaign_id bigint, date date, orders bigint, revenue double, commission_paid double")
    return fct.fact_rollup(type_warehouse(Warehouse(partners, campaigns, traffic, conversions)))


def test_executive_summary(rollup):
    got = {r.metric: r.value for r in rpt.executive_summary(rollup).collect()}
    assert got == {"total_revenue": "$191.92", "total_commission_paid": "$49.52", "total_orders": "4",
                   "aov": "$47.98", "roi": "287.6%"}


def test_stakeholder_report_lines(spark, rollup):
    perf = kpis.partner_performance(rollup)
    lines = [r.line for r in rpt.stakeholder_report(spark, rollup, perf, dt.datetime(2026, 1, 4, 21, 16, 48)).orderBy("line_no").collect()]
    assert "Computed 2026-01-04 21:16:48" in lines
    assert "$191.92 in sales over 4 orders, for $49.52 in commission (return 287.6%)" in lines
    assert "| 3 | anker | $25.99 | $12.99 | 3.95 |" in lines
    assert lines[lines.index("## Room for a larger budget") + 1:][:2] == ["- reddit", "- pinterest"]
    assert "62 partners, first by name: allbirds, amazon, apple" in lines
    assert "62 campaigns" in lines and "- main (allbirds): 1" in lines


def test_report_with_one_partner(spark, rollup):
    one = rollup.where("partner_name = 'reddit'")
    perf = kpis.partner_performance(one)
    lines = rpt.stakeholder_report(spark, one, perf, dt.datetime(2026, 1, 4)).collect()
    assert sum(1 for r in lines if r.line == "- reddit") == 1
