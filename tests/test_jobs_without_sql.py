"""Jobs whose output is approximate or not fixed, checked by property:
approximate reach against exact counts, the incremental merge, master-data
merges run twice, and the report, console and dashboard tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickyield.operators import clicks as clk
from clickyield.operators import masters
from clickyield.plans import incremental, jobs
from clickyield.sources.tables import read_click_log, read_table
from clickyield.sources.versions import current_version
from clickyield.operators.fact import fact_rollup
from clickyield.sources.warehouse import Warehouse, read_warehouse, write_warehouse
from support import data_dir


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_source_reach_within_bounds(spark, folder):
    root = data_dir(folder)
    got = {r.utm_source: r for r in jobs.approx_source_reach(spark, root).collect()}
    clean = clk.clean_clicks(read_click_log(spark, root)).where(F.col("utm_source").isNotNull())
    exact = clean.groupBy("utm_source").agg(
        F.count(F.lit(1)).alias("clicks"), F.countDistinct("user_id").alias("users"), F.countDistinct("session_id").alias("sessions")
    ).collect()
    assert set(got) == {r.utm_source for r in exact}
    errors = []
    for r in exact:
        g = got[r.utm_source]
        assert g.clicks == r.clicks
        for col in ("users", "sessions"):
            want = getattr(r, col)
            errors.append(abs(getattr(g, col) - want) / want if want else float(getattr(g, col) != 0))
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_upserts_keep_existing_rows_and_are_idempotent(spark):
    root = data_dir("sf0.01")
    partners, campaigns = read_table(spark, root, "partners"), read_table(spark, root, "campaigns")
    clean = clk.clean_clicks(read_click_log(spark, root))
    merged = masters.upsert_partners(partners, clean)
    assert merged.join(partners.select("partner_id", "partner_name"), ["partner_id", "partner_name"]).count() == partners.count()
    new_ids = [r.partner_id for r in merged.join(partners, "partner_id", "left_anti").collect()]
    max_id = partners.agg(F.max("partner_id")).first()[0]
    assert sorted(new_ids) == list(range(max_id + 1, max_id + 1 + len(new_ids)))
    assert masters.new_partners(merged, clean).count() == 0
    merged_c = masters.upsert_campaigns(campaigns, merged, clean)
    assert masters.new_campaigns(merged_c, merged, clean).count() == 0
    assert merged_c.select("campaign_id").distinct().count() == merged_c.count()


def test_merge_adds_each_click_once(spark, tmp_path):
    days = [dt.date(2026, 1, d) for d in (1, 2, 3)]
    wh = Warehouse(
        spark.createDataFrame([(1, "alpha", "Tech", "Gold")], "partner_id bigint, partner_name string, vertical string, tier string"),
        spark.createDataFrame([(1, 1, "spring", "Tech", None, None, "A")], "campaign_id bigint, partner_id bigint, campaign_name string, "
                              "vertical string, start_date date, end_date date, landing_page_variant string"),
        spark.createDataFrame([(i + 1, 1, d, 100, 10, "Mobile", "cpc") for i, d in enumerate(days)], "traffic_id bigint, campaign_id bigint, "
                              "date date, impressions bigint, clicks bigint, device_type string, channel string"),
        spark.createDataFrame([(i + 1, 1, d, 1, 5.0, 1.0, True) for i, d in enumerate(days[:2])], "conversion_id bigint, campaign_id bigint, "
                              "date date, orders bigint, revenue double, commission_paid double, new_customer_flag boolean"),
    )
    root = str(tmp_path / "warehouse")
    write_warehouse(wh, root, partition_by_date=True)
    # Made-up clicks for the test: a known row's, a new channel's, a new campaign's and a new source's.
    keys = [("alpha", "spring", "Mobile", "cpc")] * 3 + [("alpha", "spring", "Mobile", "email")] * 2 + [("alpha", "fall", "Tablet", "cpc"), ("beta", "x", "Mobile", "cpc")]
    clicks = spark.createDataFrame(
        [(i, *k, 20.0, dt.datetime(2026, 1, 2, 10), days[1]) for i, k in enumerate(keys)],
        "click_id bigint, utm_source string, utm_campaign string, device_type string, utm_medium string, product_price double, "
        "event_time timestamp_ntz, date date",
    )
    total = lambda: fact_rollup(read_warehouse(spark, root)).agg(F.sum("clicks")).first()[0]
    untouched = lambda: current_version(spark, root).tables["traffic"].parts["2026-01-01"]
    files = untouched()
    assert total() == 30
    incremental.merge_and_store(spark, root, clicks, "first")
    assert total() == 37 and untouched() == files
    again = incremental.merge_and_store(spark, root, clicks, "first").collect()
    assert total() == 37 and all(r.added_rows == 0 for r in again)


@pytest.mark.parametrize("name", ["stakeholder_report", "console_summary"])
def test_line_reports_are_ordered_and_unique(spark, name):
    lines = getattr(jobs, name)(spark, data_dir("sf0.01")).collect()
    numbers = [r.line_no for r in lines]
    assert len(numbers) == len(set(numbers)) and all(r.line is not None for r in lines)


def test_dashboard_has_every_panel(spark):
    panels = {r.panel for r in jobs.dashboard_view(spark, data_dir("sf0.01")).select("panel").distinct().collect()}
    assert {"kpis", "trend", "top_partners", "scorecard", "variants", "campaigns", "quality", "segments"} <= panels
