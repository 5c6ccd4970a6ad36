"""The analytics fact: traffic joined with its campaign-day conversions and
the campaign and partner attributes.

Join semantics.  Each traffic row is left-joined to every conversions row of
the same (campaign_id, date), then inner-joined to campaigns and partners, so
traffic of unknown campaigns or partners drops out and conversions on days
without traffic are lost.  When a campaign-day's traffic is split over
several rows (devices, channels), its orders, revenue and commission repeat
on each of them, so money sums over the fact OVERCOUNT the conversions table.
That is the documented default (attribution "repeat"); `build_fact_click_share`
instead splits each conversion over the day's traffic rows by click share.

Two shapes are offered:

* `build_fact` - the 13-column row-level fact.
* `fact_rollup` - the same fact pre-aggregated to one row per campaign-day
  (and campaign/partner attribute row).  Every sum over it equals the sum
  over the row-level fact, but it is computed by aggregating traffic and
  conversions to campaign-day grain *before* joining them, so the join is
  one-to-one and never materialises the repeated rows.  KPI rollups use it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.functions.money import MONEY
from clickyield.sources.warehouse import Warehouse

CAMPAIGN_DAY = ["campaign_id", "date"]


def join_conversions(traffic: DataFrame, conversions: DataFrame) -> DataFrame:
    """Left join of traffic to conversions on (campaign_id, date), values as stored."""
    conv = conversions.select(
        "campaign_id", "date", *[c for c in ("conversion_id", "orders", "revenue", "commission_paid") if c in conversions.columns]
    )
    return traffic.join(conv, CAMPAIGN_DAY, "left")


def _dimensions(wh: Warehouse) -> DataFrame:
    """(campaign_id, campaign_name, landing_page_variant, partner_name, vertical):
    campaigns inner-joined to partners; vertical is the partner's."""
    camp = wh.campaigns.select("campaign_id", "partner_id", "campaign_name", "landing_page_variant")
    part = wh.partners.select("partner_id", "partner_name", "vertical")
    return camp.join(part, "partner_id", "inner").drop("partner_id")


def build_fact(wh: Warehouse) -> DataFrame:
    """The 13-column fact; NULL orders/revenue/commission become 0 (money as
    DECIMAL(18,6)); no other column is filled.  Repeated rows are kept."""
    conv = wh.conversions.select("campaign_id", "date", "orders", "revenue", "commission_paid")
    joined = wh.traffic.join(conv, CAMPAIGN_DAY, "left").join(_dimensions(wh), "campaign_id", "inner")
    return joined.select(
        "date",
        "campaign_id",
        "device_type",
        "channel",
        "clicks",
        "impressions",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce(F.col("commission_paid"), F.lit(0)).cast(MONEY).alias("commission_paid"),
        "partner_name",
        "vertical",
        "campaign_name",
        "landing_page_variant",
    )


def _traffic_by_day(traffic: DataFrame) -> DataFrame:
    return traffic.groupBy(*CAMPAIGN_DAY).agg(
        F.count(F.lit(1)).alias("traffic_rows"),
        F.sum("clicks").alias("t_clicks"),
        F.sum("impressions").alias("t_impressions"),
    )


def _conversions_by_day(conversions: DataFrame) -> DataFrame:
    return conversions.groupBy(*CAMPAIGN_DAY).agg(
        F.count(F.lit(1)).alias("conv_rows"),
        F.sum("orders").alias("c_orders"),
        F.sum("revenue").alias("c_revenue"),
        F.sum("commission_paid").alias("c_commission"),
    )


def fact_rollup(wh: Warehouse, attribution: str = "repeat") -> DataFrame:
    """The fact pre-aggregated to campaign-day grain.

    Columns: date, campaign_id, partner_name, vertical, campaign_name,
    landing_page_variant, fact_rows, clicks, impressions, orders, revenue,
    commission_paid.  Sums over any grouping of these rows equal the sums over
    the row-level fact: a campaign-day with t traffic rows and k conversions
    rows contributes traffic measures k times (once if k = 0) and conversion
    measures t times ("repeat"), or exactly once ("click_share").
    """
    if attribution not in ("repeat", "click_share"):
        raise ValueError(f"unknown attribution {attribution!r}")
    t = _traffic_by_day(wh.traffic)
    c = _conversions_by_day(wh.conversions)
    days = t.join(c, CAMPAIGN_DAY, "left")
    k = F.greatest(F.coalesce(F.col("conv_rows"), F.lit(0)), F.lit(1))
    conv_factor = F.col("traffic_rows") if attribution == "repeat" else F.lit(1)
    measures = days.select(
        *CAMPAIGN_DAY,
        (F.col("traffic_rows") * k).alias("fact_rows"),
        (F.col("t_clicks") * k).cast("bigint").alias("clicks"),
        (F.col("t_impressions") * k).cast("bigint").alias("impressions"),
        (F.coalesce(F.col("c_orders"), F.lit(0)) * conv_factor).alias("orders"),
        (F.coalesce(F.col("c_revenue"), F.lit(0)) * conv_factor).alias("revenue"),
        (F.coalesce(F.col("c_commission"), F.lit(0)) * conv_factor).alias("commission_paid"),
    )
    if attribution == "repeat":
        measures = measures.withColumn("orders", F.col("orders").cast("bigint"))
    else:
        measures = measures.withColumn("orders", F.col("orders").cast("double"))
    return measures.join(_dimensions(wh), "campaign_id", "inner").select(
        "date",
        "campaign_id",
        "partner_name",
        "vertical",
        "campaign_name",
        "landing_page_variant",
        "fact_rows",
        "clicks",
        "impressions",
        "orders",
        "revenue",
        "commission_paid",
    )


def build_fact_click_share(wh: Warehouse) -> DataFrame:
    """Row-level fact with each matched conversion split by click share.

    Each conversions row's orders, revenue and commission are multiplied by
    the traffic row's clicks over the campaign-day's total traffic clicks
    (an equal split when that total is 0); measures become doubles.  The
    day totals come from an aggregate joined back (not a window), so a hot
    campaign-day is combined map-side and its join can be split by AQE.
    """
    day = wh.traffic.groupBy(*CAMPAIGN_DAY).agg(
        F.sum("clicks").alias("_day_clicks"), F.count(F.lit(1)).alias("_day_rows")
    )
    traffic = wh.traffic.join(day, CAMPAIGN_DAY, "inner")
    share = (
        F.when(F.col("_day_clicks") != 0, F.col("clicks").cast("double") / F.col("_day_clicks").cast("double"))
        .otherwise(F.lit(1.0) / F.col("_day_rows").cast("double"))
    )
    conv = wh.conversions.select("campaign_id", "date", "orders", "revenue", "commission_paid")
    joined = traffic.join(conv, CAMPAIGN_DAY, "left").join(_dimensions(wh), "campaign_id", "inner")

    def split(c: str) -> F.Column:
        return F.coalesce(F.col(c).cast("double") * share, F.lit(0.0)).alias(c)

    return joined.select(
        "date", "campaign_id", "device_type", "channel", "clicks", "impressions",
        split("orders"), split("revenue"), split("commission_paid"),
        "partner_name", "vertical", "campaign_name", "landing_page_variant",
    )


def filter_dates(fact: DataFrame, start: date | str, end: date | str) -> DataFrame:
    """Rows with start <= date <= end (none when start > end)."""
    return fact.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def filter_verticals(fact: DataFrame, verticals: list[str]) -> DataFrame:
    """Rows whose vertical is one of the listed values exactly; an empty list keeps nothing."""
    if not verticals:
        return fact.where(F.lit(False))
    return fact.where(F.col("vertical").isin(list(verticals)))


def filter_fact(fact: DataFrame, start, end, verticals: list[str]) -> DataFrame:
    """Rows within [start, end] whose vertical is one of `verticals` (both filters)."""
    return filter_verticals(filter_dates(fact, start, end), verticals)


def date_bounds(fact: DataFrame) -> DataFrame:
    """(min_date, max_date); both NULL when the fact is empty."""
    return fact.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def distinct_verticals(fact: DataFrame) -> DataFrame:
    """The verticals present, NULL as one value if any row lacks one."""
    return fact.select("vertical").distinct()


def fact_row_count(fact: DataFrame) -> F.Column:
    """Row count of a fact, or of a rollup carrying `fact_rows`."""
    if "fact_rows" in fact.columns:
        return F.coalesce(F.sum("fact_rows"), F.lit(0)).cast("bigint")
    return F.count(F.lit(1)).cast("bigint")


def row_counts(wh: Warehouse, fact: DataFrame) -> DataFrame:
    """(table, n_rows) for traffic, conversions and the fact."""
    def one(name: str, df: DataFrame, expr: F.Column) -> DataFrame:
        return df.agg(expr.alias("n_rows")).select(F.lit(name).alias("table"), "n_rows")

    n = F.count(F.lit(1)).cast("bigint")
    return one("traffic", wh.traffic, n).unionByName(one("conversions", wh.conversions, n)).unionByName(
        one("fact", fact, fact_row_count(fact))
    )


def attribution_gap(wh: Warehouse) -> DataFrame:
    """Reconciles conversions with the fact: orders and revenue reported,
    lost for lack of traffic, and counted by the repeating join."""
    conv = _conversions_by_day(wh.conversions)
    has_traffic = wh.traffic.select(*CAMPAIGN_DAY).distinct().withColumn("_t", F.lit(True))
    tagged = conv.join(has_traffic, CAMPAIGN_DAY, "left")
    source = tagged.agg(
        F.coalesce(F.sum("c_orders"), F.lit(0)).cast("bigint").alias("source_orders"),
        F.coalesce(F.sum("c_revenue"), F.lit(0)).cast("double").alias("source_revenue"),
        F.coalesce(F.sum(F.when(F.col("_t").isNull(), F.col("c_orders"))), F.lit(0)).cast("bigint").alias("unmatched_orders"),
        F.coalesce(F.sum(F.when(F.col("_t").isNull(), F.col("c_revenue"))), F.lit(0)).cast("double").alias("unmatched_revenue"),
    )
    fact = fact_rollup(wh)
    fact_totals = fact.agg(
        F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("fact_orders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("fact_revenue"),
    )
    return source.select(
        "*",
        fact_totals.select("fact_orders").scalar().alias("fact_orders"),
        fact_totals.select("fact_revenue").scalar().alias("fact_revenue"),
    )
