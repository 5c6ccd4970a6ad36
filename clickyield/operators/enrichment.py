"""Deterministic enrichment of measured clicks and traffic.

Click logs carry clicks and prices only.  Impressions, conversions and
commissions are estimated with keyed draws (see functions.draws), so the
same input always yields the same warehouse, on any cluster layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.functions.division import clip, raw_div
from clickyield.functions.draws import keyed_uniform
from clickyield.functions.money import to_money


def estimate_impressions(
    traffic: DataFrame,
    keys: list[str],
    ctr: tuple[float, float] = (0.005, 0.03),
    seed: int = 42,
) -> DataFrame:
    """impressions = max(floor(clicks / ctr), clicks), with ctr = low + width * u
    (0.5% to 3.5% by default) drawn keyed on the traffic row's grain `keys`."""
    low, width = ctr
    u = keyed_uniform("ctr", *keys, seed=seed)
    rate = F.lit(low) + F.lit(width) * u
    est = F.floor(F.col("clicks") / rate).cast("bigint")
    return traffic.withColumn("impressions", F.greatest(est, F.col("clicks").cast("bigint")))


def conversion_propensity(
    clicks: DataFrame, base: float = 0.05, bounds: tuple[float, float] = (0.01, 0.15)
) -> DataFrame:
    """cvr_prob = base * 50 / (price + 10), clipped; cheap items convert more.

    A zero divisor gives +infinity before clipping; a NULL price gives NULL.
    """
    prob = raw_div(F.lit(base * 50.0), F.col("product_price") + F.lit(10.0))
    return clicks.withColumn("cvr_prob", clip(prob, *bounds))


def flag_conversions(clicks: DataFrame, key: str = "click_id", seed: int = 42) -> DataFrame:
    """is_converted when the click's keyed draw is below cvr_prob (NULL prob: false)."""
    u = keyed_uniform("convert", F.col(key), seed=seed)
    return clicks.withColumn("is_converted", F.coalesce(u < F.col("cvr_prob"), F.lit(False)))


def attribute_revenue(
    clicks: DataFrame,
    rate: tuple[float, float] = (0.20, 0.10),
    key: str = "click_id",
    seed: int = 42,
) -> DataFrame:
    """revenue = price if converted else 0; commission = revenue * (low + width * u),
    a rate of 20% to 30% by default, with no rounding to cents.

    Both are DECIMAL(18,6): held to the nearest millionth, halves up.
    """
    low, width = rate
    u = keyed_uniform("commission", F.col(key), seed=seed)
    revenue = F.when(F.col("is_converted"), F.col("product_price")).otherwise(F.lit(0.0))
    commission = revenue * (F.lit(low) + F.lit(width) * u)
    return clicks.withColumn("revenue", to_money(revenue)).withColumn("commission", to_money(commission))


def simulate_conversions(clicks: DataFrame, seed: int = 42) -> DataFrame:
    """Propensity, conversion flag, revenue and commission for every click."""
    return attribute_revenue(flag_conversions(conversion_propensity(clicks), seed=seed), seed=seed)


def keyed_sample(df: DataFrame, keys: list[str], drop: float = 0.1, seed: int = 42) -> DataFrame:
    """Drops each row with probability `drop`, by a draw keyed on `keys`."""
    return df.where(keyed_uniform("sample", *keys, seed=seed) >= F.lit(drop))
