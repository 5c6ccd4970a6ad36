"""KPI rollups over the fact (or over its campaign-day rollup - the sums are
identical, see operators.fact).

Every KPI is a ratio of sums, never a mean of per-row ratios:
    ctr = clicks / impressions          conversion_rate = orders / clicks
    epc = revenue / clicks              aov = revenue / orders
    roi = (revenue - commission_paid) / commission_paid
Headline KPIs use the guarded rule (0 when the divisor is 0 or negative);
grouped KPIs the filled rule (signed infinity, 0 for 0/0); the variant
comparison the raw rule (0/0 is NULL).  Rows whose grouping key is NULL are
left out of grouped rollups.  Money is summed exactly as decimals and only
then converted to double.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.functions.division import filled_div, guarded_div, raw_div

KPI_NAMES = ["ctr", "conversion_rate", "epc", "aov", "roi"]


def _sums(orders_type: str = "bigint") -> list[Column]:
    return [
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast(orders_type).alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
        F.coalesce(F.sum("commission_paid"), F.lit(0)).cast("double").alias("commission_paid"),
    ]


def _kpis(div: Callable[[Column, Column], Column], names: list[str]) -> list[Column]:
    c = F.col
    formulas = {
        "ctr": div(c("clicks"), c("impressions")),
        "conversion_rate": div(c("orders"), c("clicks")),
        "epc": div(c("revenue"), c("clicks")),
        "aov": div(c("revenue"), c("orders")),
        "roi": div(c("revenue") - c("commission_paid"), c("commission_paid")),
    }
    return [formulas[n].alias(n) for n in names]


def _orders_type(fact: DataFrame) -> str:
    dtype = dict(fact.dtypes).get("orders", "bigint")
    return "double" if dtype in ("double", "float") else "bigint"


def rollup(
    fact: DataFrame,
    keys: list[str],
    kpis: list[str] = KPI_NAMES,
    div: Callable[[Column, Column], Column] = filled_div,
) -> DataFrame:
    """The five measures and the chosen KPIs per non-NULL key combination."""
    sums = fact.dropna(subset=keys).groupBy(*keys).agg(*_sums(_orders_type(fact)))
    return sums.select("*", *_kpis(div, kpis))


def overall_kpis(fact: DataFrame) -> DataFrame:
    """One row: the five totals and five KPIs; an empty fact gives zeros."""
    totals = fact.agg(*_sums(_orders_type(fact)))
    return totals.select("*", *_kpis(guarded_div, KPI_NAMES))


def partner_performance(fact: DataFrame) -> DataFrame:
    """Measures and KPIs per (partner_name, vertical)."""
    return rollup(fact, ["partner_name", "vertical"])


def campaign_performance(fact: DataFrame) -> DataFrame:
    """Measures and four KPIs (no AOV) per (campaign_name, landing_page_variant);
    same-named campaigns of different partners merge."""
    return rollup(fact, ["campaign_name", "landing_page_variant"], ["ctr", "conversion_rate", "epc", "roi"])


def variant_performance(fact: DataFrame) -> DataFrame:
    """A/B comparison per landing_page_variant: clicks, orders, revenue and
    conversion rate (raw division; no significance test)."""
    sums = fact.dropna(subset=["landing_page_variant"]).groupBy("landing_page_variant").agg(
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast(_orders_type(fact)).alias("orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
    )
    return sums.select("*", raw_div(F.col("orders"), F.col("clicks")).alias("conversion_rate"))


def daily_trend(fact: DataFrame, long: bool = False) -> DataFrame:
    """Revenue and commission per date present (no gap filling).

    long=True gives (date, metric, amount) rows, the shape a chart plots.
    """
    wide = fact.dropna(subset=["date"]).groupBy("date").agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
        F.coalesce(F.sum("commission_paid"), F.lit(0)).cast("double").alias("commission_paid"),
    )
    if not long:
        return wide
    return wide.unpivot("date", ["revenue", "commission_paid"], "metric", "amount")
