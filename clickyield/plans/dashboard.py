"""Every dashboard panel for one choice of date range and verticals.

The filters are applied once to the campaign-day fact rollup (pushed down to
the scans by Catalyst); each panel is an aggregate of the filtered rollup,
except the quality checks, which have their own findings.  The result is one
table of (panel, key, payload) rows with JSON payloads.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.operators.fact import fact_rollup, filter_fact
from clickyield.operators.insights import high_potential, segment_summary, top_partners_by_revenue, underperformers
from clickyield.operators.kpis import campaign_performance, daily_trend, overall_kpis, partner_performance, variant_performance
from clickyield.operators.quality import fact_findings, quality_report
from clickyield.plans.report import executive_summary, partner_scorecard
from clickyield.session import checkpoint_root
from clickyield.sources.warehouse import Warehouse


def _panel(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    key = F.to_json(F.struct(*keys)) if keys else F.lit("")
    return df.select(F.lit(name).alias("panel"), key.alias("key"), F.to_json(F.struct(*df.columns)).alias("payload"))


def dashboard_panels(
    wh: Warehouse, start: date | str, end: date | str, verticals: list[str], materialize: bool = True
) -> dict[str, DataFrame]:
    """Each panel as a DataFrame.  With materialize=True the filtered
    campaign-day rollup and the partner rollup are written once to the
    shared checkpoint folder and every panel reads them."""
    rolled = filter_fact(fact_rollup(wh), start, end, verticals)
    findings = filter_fact(fact_findings(wh), start, end, verticals)
    if materialize:
        checkpoint_root(rolled.sparkSession)
        rolled = rolled.checkpoint(eager=True)
    perf = partner_performance(rolled)
    if materialize:
        perf = perf.checkpoint(eager=True)
    return {
        "kpis": overall_kpis(rolled),
        "summary_cards": executive_summary(rolled),
        "trend": daily_trend(rolled),
        "top_partners": top_partners_by_revenue(perf, 10),
        "scorecard": partner_scorecard(perf),
        "efficiency": perf.select("partner_name", "vertical", "clicks", "roi", "revenue"),
        "variants": variant_performance(rolled),
        "campaigns": campaign_performance(rolled),
        "quality": quality_report(findings),
        "underperformers": underperformers(perf),
        "high_potential": high_potential(perf),
        "segments": segment_summary(perf),
    }


PANEL_KEYS = {
    "kpis": [], "summary_cards": ["metric"], "trend": ["date"], "top_partners": ["rank"],
    "scorecard": ["partner_name", "vertical"], "efficiency": ["partner_name", "vertical"],
    "variants": ["landing_page_variant"], "campaigns": ["campaign_name", "landing_page_variant"],
    "quality": ["check_order"], "underperformers": ["partner_name", "vertical"],
    "high_potential": ["partner_name", "vertical"], "segments": ["segment"],
}


def dashboard_view(wh: Warehouse, start: date | str, end: date | str, verticals: list[str]) -> DataFrame:
    """(panel, key, payload): all panels as one table."""
    out = None
    for name, df in dashboard_panels(wh, start, end, verticals).items():
        p = _panel(name, df, PANEL_KEYS[name])
        out = p if out is None else out.unionByName(p)
    return out
