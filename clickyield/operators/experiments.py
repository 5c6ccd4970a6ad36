"""Compares landing-page variants with campaigns as the units of the test.

Clicks of one campaign resemble each other, so counting every click as a trial
of its own would make chance differences look certain.  The conversion rate is a
ratio of sums over campaigns, and its variance that of such a ratio.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.operators.fact import CAMPAIGN_DAY
from clickyield.operators.quality import dedupe_conversion_loads, dedupe_traffic_loads
from clickyield.sources.warehouse import Warehouse


def campaign_units(wh: Warehouse) -> DataFrame:
    """(campaign_id, vertical, variant, c, o): clicks, and orders on days with traffic, of every campaign with clicks and variant A or B."""
    clicks = dedupe_traffic_loads(wh.traffic).groupBy(*CAMPAIGN_DAY).agg(F.sum("clicks").alias("clicks"))
    orders = dedupe_conversion_loads(wh.conversions).groupBy(*CAMPAIGN_DAY).agg(F.sum("orders").alias("orders"))
    totals = clicks.join(orders, CAMPAIGN_DAY, "left").groupBy("campaign_id").agg(
        F.sum("clicks").alias("c"), F.coalesce(F.sum("orders"), F.lit(0)).alias("o")
    )
    tested = wh.campaigns.where(F.col("landing_page_variant").isin("A", "B")).select(
        "campaign_id", "partner_id", F.col("landing_page_variant").alias("variant")
    )
    owners = wh.partners.select("partner_id", "vertical")
    return totals.where("c > 0").join(tested, "campaign_id").join(owners, "partner_id").drop("partner_id")


def _arm(variant: str) -> list[Column]:
    """A variant's number of units, rate and variance of the rate."""
    own = lambda c: F.when(F.col("variant") == variant, F.col(c).cast("double"))
    n, clicks = F.count(own("c")), F.sum(own("c"))
    rate = F.try_divide(F.sum(own("o")), clicks)
    # sum((o - rate * c)^2) / n: the differences add up to nothing, so it is their
    # variance, which these moments give without a second pass.
    spread = F.var_pop(own("o")) - 2 * rate * F.covar_pop(own("o"), own("c")) + rate * rate * F.var_pop(own("c"))
    var = F.when(n >= 2, n / (n - 1) * n * F.greatest(spread, F.lit(0.0)) / (clicks * clicks))
    x = variant.lower()
    return [n.alias(f"campaigns_{x}"), rate.alias(f"rate_{x}"), var.alias(f"var_{x}")]


def variant_significance(units: DataFrame, z: float = 1.96) -> DataFrame:
    """Difference of the conversion rates of B and A with its interval, per vertical and, with vertical NULL, over all units."""
    arms = [*_arm("A"), *_arm("B")]
    by_vertical = units.where(F.col("vertical").isNotNull()).groupBy("vertical").agg(*arms)
    every = units.agg(*arms).select(F.lit(None).cast("string").alias("vertical"), "*")
    difference, error = F.col("rate_b") - F.col("rate_a"), F.sqrt(F.col("var_a") + F.col("var_b"))
    return by_vertical.unionByName(every).select(
        "vertical", "campaigns_a", "campaigns_b", "rate_a", "rate_b", difference.alias("difference"), error.alias("std_error"),
        (difference - z * error).alias("ci_low"), (difference + z * error).alias("ci_high"),
    )
