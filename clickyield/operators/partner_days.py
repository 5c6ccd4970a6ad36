"""What partners do from day to day and month to month: anomalies, forecasts and payout statements.

Conversions count once each, whether or not their day has traffic, and rows that
a repeated load appended under new ids don't count.  Everything is summed by campaign before
partners are looked up, so a partner with a large share of all rows costs no more than
its campaigns and days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickyield.operators.quality import dedupe_conversion_loads, dedupe_traffic_loads
from clickyield.sources.warehouse import Warehouse, type_conversions


def _conversions(wh: Warehouse) -> DataFrame:
    return type_conversions(dedupe_conversion_loads(wh.conversions))


def _owned(wh: Warehouse) -> DataFrame:
    """(campaign_id, partner_id, start_date, end_date) of the known partners' campaigns."""
    return wh.campaigns.select("campaign_id", "partner_id", "start_date", "end_date").join(
        wh.partners.select("partner_id"), "partner_id", "left_semi"
    )


def partner_days(wh: Warehouse) -> DataFrame:
    """(partner_id, date, clicks, revenue) for every day from a partner's first traffic to the last day of all traffic."""
    owners = _owned(wh).select("campaign_id", "partner_id")
    key = ["partner_id", "date"]

    def daily(df: DataFrame, measure: str) -> DataFrame:
        by_campaign = df.groupBy("campaign_id", "date").agg(F.sum(measure).alias(measure))
        return by_campaign.join(owners, "campaign_id").groupBy(*key).agg(F.sum(measure).alias(measure))

    clicks = daily(dedupe_traffic_loads(wh.traffic), "clicks")
    revenue = daily(_conversions(wh), "revenue")
    last = wh.traffic.select(F.max("date")).scalar()
    days = clicks.groupBy("partner_id").agg(F.min("date").alias("first")).select(
        "partner_id", F.explode(F.sequence("first", last)).alias("date")
    )
    filled = days.join(clicks, key, "left").join(revenue, key, "left")
    return filled.select(*key, *(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in ("clicks", "revenue")))


def daily_anomalies(days: DataFrame, baseline: int = 28, z: float = 3.0, least_deviation: float = 1e-6) -> DataFrame:
    """(partner_id, date, metric, value, baseline_mean, z) of values over z sample deviations from the mean of the `baseline` days before."""
    order = Window.partitionBy("partner_id", "metric").orderBy("date")
    before = order.rowsBetween(-baseline, -1)
    measured = days.unpivot(["partner_id", "date"], ["clicks", "revenue"], "metric", "value").select(
        "partner_id", "date", "metric", "value",
        F.avg("value").over(before).alias("baseline_mean"), F.stddev_samp("value").over(before).alias("deviation"),
        F.row_number().over(order).alias("day"),
    )
    known = measured.where((F.col("day") > baseline) & (F.col("deviation") >= least_deviation))
    return known.withColumn("z", (F.col("value") - F.col("baseline_mean")) / F.col("deviation")).where(F.abs("z") > z).drop("deviation", "day")


def _days_between(first: Column, last: Column) -> Column:
    """Days of a campaign's flight from `first` to `last`, both included."""
    ends = F.least(F.col("end_date"), last)  # skips a missing end
    return F.greatest(F.date_diff(ends, F.greatest(F.col("start_date"), first)) + 1, F.lit(0))


def forecast_revenue(wh: Warehouse, days: int = 28, campaign_prior: float = 40.0, partner_prior: float = 60.0) -> DataFrame:
    """Each partner's revenue of the last `days` days and those before, a forecast of the former made without them, and one of the next.

    A campaign is expected to earn its revenue per day so far on each day of its flight that
    lies ahead.  New campaigns have little history, so their rate is drawn towards their partner's, as if they had
    earned that for `campaign_prior` days, and the partner's towards that of all.
    """
    T = wh.traffic.select(F.max("date")).scalar()
    cut = F.date_sub(T, days)
    conversions = _conversions(wh).select("campaign_id", "date", "revenue")
    until = lambda day: F.sum(F.when(F.col("date") <= day, F.col("revenue")))
    between = lambda first, last: F.sum(F.when((F.col("date") > first) & (F.col("date") <= last), F.col("revenue")))
    earned = conversions.groupBy("campaign_id").agg(
        until(cut).alias("to_cut"), until(T).alias("to_now"), between(cut, T).alias("actual"),
        between(F.date_sub(T, 2 * days), cut).alias("previous"),
    )
    campaigns = _owned(wh).join(earned, "campaign_id", "left")
    # History begins with the first day that either table has; a later row can't move it.
    begin = F.least(wh.traffic.select(F.min("date")).scalar(), wh.conversions.select(F.min("date")).scalar())

    terms = []
    for name, day in (("to_cut", cut), ("to_now", T)):
        revenue = F.coalesce(F.col(name).cast("double"), F.lit(0.0))
        past = F.coalesce(_days_between(begin, day), F.lit(0))
        ahead = F.coalesce(_days_between(F.date_add(day, 1), F.date_add(day, days)), F.lit(0))
        weight = ahead / (past + campaign_prior)
        terms += [
            F.sum(revenue).alias(f"{name}_revenue"), F.sum(past).alias(f"{name}_days"),
            F.sum(weight * revenue).alias(f"{name}_own"), F.sum(weight * campaign_prior).alias(f"{name}_shared"),
        ]
    amount = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(f"{c}_revenue")
    partners = campaigns.groupBy("partner_id").agg(amount("actual"), amount("previous"), *terms)
    overall = partners.agg(
        *(F.coalesce(F.try_divide(F.sum(f"{n}_revenue"), F.sum(f"{n}_days")), F.lit(0.0)).alias(n) for n in ("to_cut", "to_now"))
    )

    def forecast(name: str) -> Column:
        rate = (F.col(f"{name}_revenue") + partner_prior * overall.select(name).scalar()) / (F.col(f"{name}_days") + partner_prior)
        return F.col(f"{name}_own") + F.col(f"{name}_shared") * rate

    return partners.select(
        "partner_id", "actual_revenue", "previous_revenue", forecast("to_cut").alias("backtest_revenue"), forecast("to_now").alias("next_revenue")
    )


def payout_statement(wh: Warehouse) -> DataFrame:
    """Per month and partner account: orders, sales, refunds and commission as reported.

    Conversions of unknown campaigns or partners are kept under partner_id NULL.
    """
    # Amounts keep all their digits, and their sums don't depend on the order of rows.
    exact = lambda c: F.col(c).cast("decimal(30,12)")
    revenue = exact("revenue")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    by_campaign = dedupe_conversion_loads(wh.conversions).groupBy(F.trunc("date", "month").alias("month"), "campaign_id").agg(
        total("orders").alias("orders"),
        total(F.when(revenue > 0, revenue)).alias("sales"),
        total(F.when(revenue < 0, revenue)).alias("refunds"),
        total(exact("commission_paid")).alias("commission_paid"),
        F.count_if(F.col("commission_paid").isNull()).alias("missing_commissions"),
    )
    accounts = wh.campaigns.select("campaign_id", "partner_id").join(wh.partners.select("partner_id", "partner_name"), "partner_id")
    amount = lambda c: F.sum(c).cast("double").alias(c)
    count = lambda c: F.sum(c).cast("bigint").alias(c)
    return by_campaign.join(accounts, "campaign_id", "left").groupBy("month", "partner_id", "partner_name").agg(
        count("orders"), amount("sales"), amount("refunds"), amount("commission_paid"), count("missing_commissions")
    )


def revenue_drivers(wh: Warehouse) -> DataFrame:
    """(month, partner_id, previous_revenue, revenue, traffic_effect, conversion_effect, order_value_effect) per partner and month.

    The effects split the change since the month before into that of clicks, of orders
    per click and of revenue per order; they are NULL where a month has no clicks or orders.
    """
    owners = _owned(wh).select("campaign_id", "partner_id")
    month = F.trunc("date", "month")
    none = F.lit(0).cast("decimal(30,12)")
    traffic = dedupe_traffic_loads(wh.traffic).groupBy(month.alias("month"), "campaign_id").agg(
        F.sum("clicks").alias("k"), F.max(F.lit(0)).alias("o"), F.max(none).alias("r")
    )
    earned = dedupe_conversion_loads(wh.conversions).groupBy(month.alias("month"), "campaign_id").agg(
        F.max(F.lit(0)).alias("k"), F.sum("orders").alias("o"), F.sum(F.col("revenue").cast("decimal(30,12)")).alias("r")
    )
    sums = lambda *names: [F.sum(n).cast("double").alias(n) for n in names]
    monthly = traffic.unionByName(earned).join(owners, "campaign_id").groupBy("partner_id", "month").agg(*sums("k", "o", "r"))
    zero = F.lit(0.0)
    now = monthly.select("partner_id", "month", *(F.col(c).alias(f"{c}1") for c in "kor"), *(zero.alias(f"{c}0") for c in "kor"))
    before = monthly.select(
        "partner_id", F.add_months("month", 1).alias("month"), *(zero.alias(f"{c}1") for c in "kor"), *(F.col(c).alias(f"{c}0") for c in "kor")
    )
    paired = now.unionByName(before).groupBy("partner_id", "month").agg(*sums("k0", "k1", "o0", "o1", "r0", "r1"))
    first, last = (wh.traffic.select(F.trunc(f("date"), "month")).scalar() for f in (F.min, F.max))
    k0, k1, o0, o1, r0, r1 = (F.col(c) for c in ("k0", "k1", "o0", "o1", "r0", "r1"))
    known = (k0 != 0) & (k1 != 0) & (o0 != 0) & (o1 != 0)
    ratio = F.try_divide
    return paired.where((F.col("month") > first) & (F.col("month") <= last)).select(
        "month", "partner_id", r0.alias("previous_revenue"), r1.alias("revenue"),
        F.when(known, (k1 - k0) * ratio(r0, k0)).alias("traffic_effect"),
        F.when(known, (ratio(o1, k1) - ratio(o0, k0)) * k1 * ratio(r0, o0)).alias("conversion_effect"),
        F.when(known, (ratio(r1, o1) - ratio(r0, o0)) * o1).alias("order_value_effect"),
    )
