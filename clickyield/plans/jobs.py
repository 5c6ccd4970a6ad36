"""Runnable jobs: each takes a SparkSession and the folder holding the source
tables (`<root>/<table>.parquet`) and returns the job's result DataFrame.

Jobs that load a warehouse (ingestion, loads, master merges, the nightly
refresh) take its folder as `target` and replace what it holds in one step; every
other job reads such a folder like one of plain tables.  Without a target they use
one under the session's shared folder (see clickyield.session), always the same.
Quarantines and reports go to a new folder each time.

KPI jobs aggregate the campaign-day fact rollup (operators.fact.fact_rollup),
which equals the row-level fact's sums without materialising the repeated
rows, and the quality checks count them without it; only fact extracts use the row-level fact.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickyield.operators import calendar as cal
from clickyield.operators import clicks as clk
from clickyield.operators import dimensions as dims
from clickyield.operators import enrichment as enr
from clickyield.operators import experiments
from clickyield.operators import fact as fct
from clickyield.operators import insights as ins
from clickyield.operators import journeys
from clickyield.operators import kpis
from clickyield.operators import masters
from clickyield.operators import partner_days
from clickyield.operators import quality as qa
from clickyield.operators import reach
from clickyield.operators import repeat_clicks
from clickyield.operators import rollups
from clickyield.plans import dashboard as dash
from clickyield.plans import exports
from clickyield.plans import incremental
from clickyield.plans import ingest as ing
from clickyield.plans import refresh
from clickyield.plans import report as rpt
from clickyield.session import checkpoint_root, default_target, new_work_dir
from clickyield.sources import click_files as cf
from clickyield.sources import warehouse as whs
from clickyield.sources.reports import write_report
from clickyield.sources.csv_records import read_csv_records
from clickyield.sources.tables import read_click_log, read_table
from clickyield.sources.versions import current_version, update_table

# The selection of the dashboard's jobs unless they are given another: February and March 2026, Tech and Home.
PERIOD_START = "2026-02-01"
PERIOD_END = "2026-03-31"
PERIOD_VERTICALS = ["Tech", "Home"]
# The reporting span of the campaign calendars.
SPAN_START = "2026-01-01"
SPAN_END = "2026-06-30"


# ---------------------------------------------------------------- click log

def _clean(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Clean clicks with only the named columns (plus click_id, event_time and
    date): the dedupe is an exact-row distinct, so projecting first keeps the
    scan and the shuffle to the columns the job reads."""
    return clk.clean_clicks(read_click_log(spark, root), columns)


def _clean_once(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Clean clicks restricted to `columns`, deduplicated once and written to
    the shared checkpoint folder, for jobs that read them more than once
    (so the raw log is scanned and shuffled a single time)."""
    checkpoint_root(spark)
    return clk.clean_clicks(read_click_log(spark, root), columns).checkpoint(eager=True)


_KEY_COLUMNS = ["utm_source", "utm_campaign"]
_TRAFFIC_COLUMNS = ["utm_source", "utm_campaign", "device_type", "utm_medium"]
_CONVERSION_COLUMNS = ["utm_source", "utm_campaign", "product_price"]


def dedupe_click_log(spark: SparkSession, root: str) -> DataFrame:
    """The click log with redelivered copies removed, one row per click, columns as delivered."""
    return clk.dedupe_clicks(read_click_log(spark, root))


def click_dates(spark: SparkSession, root: str) -> DataFrame:
    """Zone-free event time and calendar date of every click whose timestamp is missing or valid."""
    return clk.click_dates(read_click_log(spark, root))


def validate_click_log(spark: SparkSession, root: str) -> DataFrame:
    """How many clicks break each ingestion rule, to judge a load before running it."""
    return clk.validate_clicks(read_click_log(spark, root))


def quarantine_click_log(spark: SparkSession, root: str) -> DataFrame:
    """Writes the quarantined clicks as their own table and returns it."""
    path = os.path.join(new_work_dir(spark, "quarantine"), "quarantine.parquet")
    clk.quarantine_clicks(read_click_log(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def build_partners(spark: SparkSession, root: str) -> DataFrame:
    """Partner dimension: one row per traffic source, numbered by its first click."""
    return dims.build_partners(_clean(spark, root, ["utm_source"]))


def assign_verticals(spark: SparkSession, root: str) -> DataFrame:
    """Partner dimension with a reproducibly drawn vertical per partner."""
    return dims.assign_verticals(dims.build_partners(_clean(spark, root, ["utm_source"])))


def build_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Campaign dimension: one row per (source, campaign) pair, numbered by first click, with its partner."""
    return dims.build_campaigns(_clean(spark, root, _KEY_COLUMNS)).select("campaign_id", "partner_id", "campaign_name")


def assign_variants(spark: SparkSession, root: str) -> DataFrame:
    """Campaign dimension with a reproducibly drawn landing-page variant per campaign."""
    c = dims.build_campaigns(_clean(spark, root, _KEY_COLUMNS))
    return dims.assign_variants(c).select("campaign_id", "utm_source", "campaign_name", "landing_page_variant")


def attach_campaign_id(spark: SparkSession, root: str) -> DataFrame:
    """Every clean click tagged with the id of its (source, campaign) pair."""
    clean = _clean_once(spark, root, _KEY_COLUMNS)
    camps = dims.build_campaigns(clean)
    return dims.attach_campaign_id(clean.select("click_id", "utm_source", "utm_campaign"), camps).select(
        "click_id", "utm_source", "utm_campaign", "campaign_id"
    )


def daily_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per campaign, day, device and medium from the click log."""
    clean = _clean_once(spark, root, _TRAFFIC_COLUMNS)
    return rollups.daily_traffic(clean, dims.build_campaigns(clean))


def estimate_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Daily traffic with impressions back-estimated from a drawn click-through rate."""
    clean = _clean_once(spark, root, _TRAFFIC_COLUMNS)
    return rollups.daily_traffic(clean, dims.build_campaigns(clean), impressions=True)


def conversion_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Each click's conversion probability from its product price."""
    clean = _clean(spark, root, ["product_price"])
    return enr.conversion_propensity(clean).select("click_id", "product_price", "cvr_prob")


def flag_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Which clicks converted, by a keyed draw against the conversion probability."""
    flagged = enr.flag_conversions(enr.conversion_propensity(_clean(spark, root, ["product_price"])))
    return flagged.select("click_id", "cvr_prob", "is_converted")


def attribute_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each click's simulated revenue and commission."""
    clean = _clean(spark, root, ["product_price"])
    return enr.simulate_conversions(clean).select("click_id", "is_converted", "revenue", "commission")


def daily_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Simulated orders, revenue and commission per campaign and day, days without orders kept."""
    clean = _clean_once(spark, root, _CONVERSION_COLUMNS)
    return rollups.daily_conversions(clean, dims.build_campaigns(clean))


def approx_source_reach(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and approximate distinct shoppers and sessions per traffic source."""
    return reach.source_reach(_clean(spark, root, ["utm_source", "user_id", "session_id"]))


def approx_top_sources(spark: SparkSession, root: str) -> DataFrame:
    """The ten traffic sources with the most clicks."""
    return reach.top_sources(_clean(spark, root, ["utm_source"]), 10)


def _ingest_clicks(spark: SparkSession, root: str, target: str | None) -> ing.IngestResult:
    return ing.ingest_clicks(spark, read_click_log(spark, root), target or default_target(spark, "warehouse"))


def ingest_click_log(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Full refresh of the warehouse in `target` from the click log; returns the load summary."""
    return _ingest_clicks(spark, root, target).summary


def click_log_partner_performance(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Ingests the click log into a warehouse, then reports partner performance from it."""
    return kpis.partner_performance(fct.fact_rollup(_ingest_clicks(spark, root, target).warehouse))


def click_log_overall_kpis(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Ingests the click log into a warehouse, then reports the headline totals and KPIs."""
    return kpis.overall_kpis(fct.fact_rollup(_ingest_clicks(spark, root, target).warehouse))


def refresh_reporting_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Nightly refresh: ingests the click log, builds every reporting table from the stored warehouse and
    returns rows, clicks, orders and revenue of each table, so that they can be reconciled."""
    return refresh.refresh_reporting_tables(spark, read_click_log(spark, root), target or default_target(spark, "warehouse"))


def read_click_files(spark: SparkSession, root: str) -> DataFrame:
    """Typed click rows parsed from raw CSV export lines, bound by each file's header."""
    return cf.read_click_exports(_click_files_table(spark, root))


def _click_files_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "click_files")


def _ingest_lines(spark: SparkSession, root: str, target: str | None) -> ing.IngestResult:
    return ing.ingest_click_exports(spark, _click_files_table(spark, root), target or default_target(spark, "warehouse"))


def ingest_click_files(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Full refresh of the warehouse in `target` from raw CSV export lines; returns the load summary."""
    return _ingest_lines(spark, root, target).summary


def ingest_click_files_partner_performance(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Ingests the CSV exports into a warehouse, then reports partner performance."""
    return kpis.partner_performance(fct.fact_rollup(_ingest_lines(spark, root, target).warehouse))


def ingest_click_csv(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Full refresh of the warehouse in `target` from the CSV export files in the folder `root`; returns the load summary."""
    return ing.ingest_click_csv(spark, root, target or default_target(spark, "warehouse")).summary


def load_export_files(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Loads CSV exports, given as lines, into the click table in `target`, each file once; returns line counts per file.

    Without a target the clicks go to a new folder, so every file is loaded.
    """
    return exports.load_exports(spark, _click_files_table(spark, root), target or new_work_dir(spark, "export-clicks"))


def load_csv_files(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """`load_export_files` for a folder of CSV files."""
    return exports.load_exports(spark, read_csv_records(spark, root), target or new_work_dir(spark, "export-clicks"))


def upsert_partners_from_clicks(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merges the click log's sources into the partner master and returns it.

    With a `target` warehouse its own partners are extended, else the data folder's.
    """
    partners = read_table(spark, target or root, "partners")
    merged = masters.upsert_partners(partners, _clean(spark, root, ["utm_source"]))
    return update_table(spark, target or default_target(spark, "masters"), "partners", merged)


def upsert_campaigns_from_clicks(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merges the click log's source and campaign pairs into the campaign master and returns it.

    With a `target` warehouse its own masters are used, else the data folder's.
    """
    wh = whs.read_raw_warehouse(spark, target or root)
    merged = masters.upsert_campaigns(wh.campaigns, wh.partners, _clean(spark, root, _KEY_COLUMNS))
    return update_table(spark, target or default_target(spark, "masters"), "campaigns", merged)


def merge_ingested_traffic(spark: SparkSession, root: str, target: str | None = None, batch: str = "click_log") -> DataFrame:
    """Folds the click log into a stored warehouse; returns per-table (existing_rows, added_rows, n_rows).

    Without a `target` warehouse, or where it has no version yet, the data folder's own tables are stored there first.
    """
    target = target or new_work_dir(spark, "merge")
    if current_version(spark, target) is None:
        whs.write_warehouse(whs.read_raw_warehouse(spark, root), target, partition_by_date=True)
    clean = _clean_once(spark, root, [*_TRAFFIC_COLUMNS, "product_price"])
    return incremental.merge_and_store(spark, target, clean, batch)


# ---------------------------------------------------------------- warehouse

def _wh(spark: SparkSession, root: str) -> whs.Warehouse:
    return whs.read_warehouse(spark, root)


def _rollup(spark: SparkSession, root: str) -> DataFrame:
    return fct.fact_rollup(_wh(spark, root))


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return fct.build_fact(_wh(spark, root))


def _perf(spark: SparkSession, root: str) -> DataFrame:
    return kpis.partner_performance(_rollup(spark, root))


def _period_rollup(spark: SparkSession, root: str, start: str, end: str, verticals: list[str]) -> DataFrame:
    return fct.filter_fact(_rollup(spark, root), start, end, verticals)


def load_warehouse(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Types a warehouse given in either layout and stores it in `target` as analytics input; returns row counts."""
    return whs.load_warehouse(spark, root, target or default_target(spark, "warehouse"))


def join_conversions(spark: SparkSession, root: str) -> DataFrame:
    """Traffic rows with their campaign-day conversions attached, values as stored."""
    wh = whs.read_raw_warehouse(spark, root)
    return fct.join_conversions(wh.traffic, wh.conversions).select(
        "traffic_id", "campaign_id", "date", "device_type", "channel", "impressions", "clicks",
        "conversion_id", "orders", "revenue", "commission_paid",
    )


def build_fact(spark: SparkSession, root: str) -> DataFrame:
    """The 13-column analytics fact (conversions repeated on each traffic row of their day)."""
    return _fact(spark, root)


def build_fact_click_share(spark: SparkSession, root: str) -> DataFrame:
    """The analytics fact with each day's conversions split over its traffic rows by click share."""
    return fct.build_fact_click_share(_wh(spark, root))


def overall_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline totals and KPIs over the whole fact."""
    return kpis.overall_kpis(_rollup(spark, root))


def partner_performance(spark: SparkSession, root: str) -> DataFrame:
    """Measures and KPIs per partner and vertical."""
    return _perf(spark, root)


def click_share_partner_performance(spark: SparkSession, root: str) -> DataFrame:
    """Partner performance over the click-share fact, so money is not overcounted."""
    return kpis.partner_performance(fct.fact_rollup(_wh(spark, root), attribution="click_share"))


def campaign_performance(spark: SparkSession, root: str) -> DataFrame:
    """Measures and KPIs per campaign name and landing-page variant."""
    return kpis.campaign_performance(_rollup(spark, root))


def variant_performance(spark: SparkSession, root: str) -> DataFrame:
    """A/B comparison of landing-page variants."""
    return kpis.variant_performance(_rollup(spark, root))


def daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Revenue and commission per day."""
    return kpis.daily_trend(_rollup(spark, root))


def daily_trend_long(spark: SparkSession, root: str) -> DataFrame:
    """The daily trend as (date, metric, amount) rows for charting."""
    return kpis.daily_trend(_rollup(spark, root), long=True)


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest fact date, the default dashboard range."""
    return fct.date_bounds(_rollup(spark, root))


def distinct_verticals(spark: SparkSession, root: str) -> DataFrame:
    """The verticals present in the fact, the dashboard's filter choices."""
    return fct.distinct_verticals(_rollup(spark, root))


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of traffic, conversions and the fact."""
    wh = _wh(spark, root)
    return fct.row_counts(wh, fct.fact_rollup(wh))


def attribution_gap(spark: SparkSession, root: str) -> DataFrame:
    """Reconciles conversions with the fact: reported, lost without traffic, and counted after the join."""
    return fct.attribution_gap(_wh(spark, root))


def filter_fact_dates(spark: SparkSession, root: str, start: str = PERIOD_START, end: str = PERIOD_END) -> DataFrame:
    """Fact rows within a date range."""
    return fct.filter_dates(_fact(spark, root), start, end)


def filter_fact_verticals(spark: SparkSession, root: str, verticals: list[str] = PERIOD_VERTICALS) -> DataFrame:
    """Fact rows of the listed verticals."""
    return fct.filter_verticals(_fact(spark, root), verticals)


def underperformers(spark: SparkSession, root: str) -> DataFrame:
    """Partners with ROI below 1.0, candidates for renegotiation."""
    return ins.underperformers(_perf(spark, root))


def high_potential(spark: SparkSession, root: str) -> DataFrame:
    """Partners with ROI above 4.0, candidates for more budget."""
    return ins.high_potential(_perf(spark, root))


def efficiency_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Clicks, ROI and revenue per partner: volume against return."""
    return ins.efficiency_matrix(_perf(spark, root))


def top_partners_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest-revenue partners with their ROI."""
    return ins.top_partners_by_revenue(_perf(spark, root), 10)


def top_partners_by_roi(spark: SparkSession, root: str) -> DataFrame:
    """The three highest-ROI partners."""
    return ins.top_partners_by_roi(_perf(spark, root), 3)


def partner_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """The report's top-five leaderboard by revenue with ROI and EPC."""
    return ins.partner_leaderboard(_perf(spark, root), 5)


def scale_up_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """The two highest-revenue partners the report recommends scaling."""
    return ins.scale_up_recommendations(_perf(spark, root), 2)


def segment_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size and first names of the underperformer and high-potential segments."""
    return ins.segment_summary(_perf(spark, root))


def check_clicks_exceed_impressions(spark: SparkSession, root: str) -> DataFrame:
    """Critical check: fact rows with more clicks than impressions."""
    return qa.check_clicks_exceed_impressions(qa.fact_findings(_wh(spark, root)))


def check_negative_money(spark: SparkSession, root: str) -> DataFrame:
    """Critical check: fact rows with negative revenue or commission."""
    return qa.check_negative_money(qa.fact_findings(_wh(spark, root)))


def check_missing_values(spark: SparkSession, root: str) -> DataFrame:
    """Warning check: NULL cells in the fact."""
    return qa.check_missing_values(qa.fact_findings(_wh(spark, root)))


def check_revenue_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Informational check: positive-revenue rows more than three standard deviations out."""
    return qa.check_revenue_outliers(qa.fact_findings(_wh(spark, root)))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All fact checks that fired, in order with severity, or a single PASSED row."""
    return qa.quality_report(qa.fact_findings(_wh(spark, root)))


def check_keys(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate dimension keys and foreign keys that point nowhere."""
    return qa.check_keys(whs.read_raw_warehouse(spark, root))


def dedupe_traffic_loads(spark: SparkSession, root: str) -> DataFrame:
    """Traffic without rows a repeated load appended under new ids."""
    return qa.dedupe_traffic_loads(read_table(spark, root, "traffic"))


def dedupe_conversion_loads(spark: SparkSession, root: str) -> DataFrame:
    """Conversions without rows a repeated load appended under new ids."""
    return qa.dedupe_conversion_loads(read_table(spark, root, "conversions"))


def period_partner_performance(
    spark: SparkSession, root: str, start: str = PERIOD_START, end: str = PERIOD_END, verticals: list[str] = PERIOD_VERTICALS
) -> DataFrame:
    """Partner performance for a date range and a list of verticals."""
    return kpis.partner_performance(_period_rollup(spark, root, start, end, verticals))


def period_overall_kpis(
    spark: SparkSession, root: str, start: str = PERIOD_START, end: str = PERIOD_END, verticals: list[str] = PERIOD_VERTICALS
) -> DataFrame:
    """Headline totals and KPIs for a date range and a list of verticals."""
    return kpis.overall_kpis(_period_rollup(spark, root, start, end, verticals))


def period_variant_performance(
    spark: SparkSession, root: str, start: str = PERIOD_START, end: str = PERIOD_END, verticals: list[str] = PERIOD_VERTICALS
) -> DataFrame:
    """Variant comparison for a date range and a list of verticals."""
    return kpis.variant_performance(_period_rollup(spark, root, start, end, verticals))


def period_daily_trend(
    spark: SparkSession, root: str, start: str = PERIOD_START, end: str = PERIOD_END, verticals: list[str] = PERIOD_VERTICALS
) -> DataFrame:
    """Daily revenue and commission for a date range and a list of verticals."""
    return kpis.daily_trend(_period_rollup(spark, root, start, end, verticals))


def period_quality_report(
    spark: SparkSession, root: str, start: str = PERIOD_START, end: str = PERIOD_END, verticals: list[str] = PERIOD_VERTICALS
) -> DataFrame:
    """The quality report over the dashboard's filtered fact."""
    rows = fct.filter_fact(qa.fact_findings(_wh(spark, root)), start, end, verticals)
    return qa.quality_report(rows)


def executive_summary(spark: SparkSession, root: str) -> DataFrame:
    """The report's headline figures as display text."""
    return rpt.executive_summary(_rollup(spark, root))


def partner_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Partner performance formatted for display."""
    return rpt.partner_scorecard(_perf(spark, root))


def _materialized(df: DataFrame) -> DataFrame:
    """df written once to the shared checkpoint folder, so the several
    branches of a report read it instead of each recomputing it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stakeholder_report(spark: SparkSession, root: str) -> DataFrame:
    """Writes the report as Markdown text under a new folder and returns its lines."""
    rolled = _rollup(spark, root)
    perf = _materialized(kpis.partner_performance(rolled))
    lines = rpt.stakeholder_report(spark, rolled, perf, datetime.now().replace(microsecond=0))
    path = os.path.join(new_work_dir(spark, "report"), "stakeholder_report.parquet")
    lines.write.parquet(path)
    stored = spark.read.parquet(path)
    write_report(stored, os.path.join(os.path.dirname(path), "stakeholder_report.md"))
    return stored


def console_summary(spark: SparkSession, root: str) -> DataFrame:
    """The analytics console run as numbered text lines."""
    wh = _wh(spark, root)
    rolled = _materialized(fct.fact_rollup(wh))
    return rpt.console_summary(rolled, qa.fact_findings(wh), kpis.partner_performance(rolled))


def dashboard_view(
    spark: SparkSession, root: str, start: str = PERIOD_START, end: str = PERIOD_END, verticals: list[str] = PERIOD_VERTICALS
) -> DataFrame:
    """Every dashboard panel for a date range and a list of verticals, as (panel, key, payload) rows."""
    return dash.dashboard_view(_wh(spark, root), start, end, verticals)


def campaign_calendar(spark: SparkSession, root: str) -> DataFrame:
    """One row per campaign and day of the reporting span, with weekend weights."""
    return cal.campaign_calendar(read_table(spark, root, "campaigns"), SPAN_START, SPAN_END)


def campaign_flight_calendar(spark: SparkSession, root: str) -> DataFrame:
    """One row per campaign and day of its own flight within the reporting span."""
    return cal.campaign_flight_calendar(read_table(spark, root, "campaigns"), SPAN_START, SPAN_END)


def sample_campaign_days(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible 90% sample of campaign-days."""
    return cal.sample_campaign_days(read_table(spark, root, "campaigns"), SPAN_START, SPAN_END)


def zero_conversion_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Campaigns with clicks and no orders - the report's follow-up list."""
    return ins.zero_conversion_campaigns(_rollup(spark, root))


def low_conversion_partners(spark: SparkSession, root: str) -> DataFrame:
    """Partners with above-average clicks and below-overall conversion rate."""
    return ins.low_conversion_partners(_perf(spark, root))


def partner_daily_yield(spark: SparkSession, root: str) -> DataFrame:
    """Daily and trailing 7-day clicks, revenue, EPC and ROI per partner."""
    return ins.partner_daily_yield(_rollup(spark, root))


# ---------------------------------------------------------------- monitoring and planning

def journey_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Simulated sales credited to the sources along each shopper's journey, by first, last and equal touch."""
    return journeys.journey_attribution(_clean_once(spark, root, ["user_id", "utm_source", "product_price"]))


def variant_significance(spark: SparkSession, root: str) -> DataFrame:
    """Whether landing page B converts better than A, per vertical and overall, with 95% intervals over campaigns."""
    checkpoint_root(spark)
    units = experiments.campaign_units(whs.read_raw_warehouse(spark, root))
    return experiments.variant_significance(units.checkpoint(eager=True))


def partner_daily_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Partner days whose clicks or revenue lie over three deviations from the four weeks before."""
    return partner_days.daily_anomalies(partner_days.partner_days(whs.read_raw_warehouse(spark, root)))


def forecast_partner_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Each partner's expected revenue of the next 28 days, with a backtest on the latest 28."""
    return partner_days.forecast_revenue(whs.read_raw_warehouse(spark, root))


def partner_payout_statement(spark: SparkSession, root: str) -> DataFrame:
    """Monthly orders, sales, refunds and commission of every partner account, each conversion counted once."""
    return partner_days.payout_statement(whs.read_raw_warehouse(spark, root))


def rolling_source_reach(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stores every source's daily reach in `target` and returns its clicks and trailing 28-day reach from there."""
    daily = reach.daily_reach(_clean(spark, root, ["utm_source", "user_id"]))
    stored = update_table(spark, target or default_target(spark, "reach"), "source_reach", daily)
    return reach.rolling_reach(stored)


def combine_click_feeds(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Joins the click log and the CSV exports into one stored click table; returns each feed's clicks per source."""
    lines = _click_files_table(spark, root)
    return exports.combine_feeds(spark, read_click_log(spark, root), lines, target or default_target(spark, "click-history"))


def resolve_source_names(spark: SparkSession, root: str) -> DataFrame:
    """Every spelling of a traffic source with its registered partner."""
    return reach.resolve_sources(_clean(spark, root, ["utm_source"]), read_table(spark, root, "partners"))


def revenue_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Each partner's monthly revenue change, split into traffic, conversion and order value."""
    return partner_days.revenue_drivers(whs.read_raw_warehouse(spark, root))


def shopper_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many shoppers of each first source and month come back in later months."""
    return reach.shopper_retention(_clean_once(spark, root, ["user_id", "utm_source"]))


def filter_repeat_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Each source's counted clicks and its shoppers' repeats within 30 minutes."""
    return repeat_clicks.repeat_click_report(_clean_once(spark, root, ["user_id", "utm_source"]))
