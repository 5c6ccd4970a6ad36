"""Reach and volume per traffic source on very large click logs.

Distinct shoppers are counted with sketches, which can be merged: a source holding a third
of all clicks costs one partial row per map task, and sketches that are stored by day
answer for any period without reading the clicks again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# 2^12 buckets: a standard error of 1.6%, in at most 4 KB.
SKETCH_BITS = 12


def _by_source(clicks: DataFrame, *keys: str):
    return clicks.where(F.col("utm_source").isNotNull()).groupBy("utm_source", *keys)


def source_reach(clicks: DataFrame) -> DataFrame:
    """(utm_source, clicks, users, sessions): exact clicks, approximate distinct user and session ids."""
    distinct = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_BITS)).cast("bigint")
    return _by_source(clicks).agg(
        F.count(F.lit(1)).cast("bigint").alias("clicks"), distinct("user_id").alias("users"), distinct("session_id").alias("sessions")
    )


def daily_reach(clicks: DataFrame) -> DataFrame:
    """(utm_source, date, clicks, shoppers): a source's clicks of a day and a sketch of its shoppers."""
    return _by_source(clicks.where(F.col("date").isNotNull()), "date").agg(
        F.count(F.lit(1)).cast("bigint").alias("clicks"), F.hll_sketch_agg("user_id", SKETCH_BITS).alias("shoppers")
    )


def rolling_reach(daily: DataFrame, days: int = 28) -> DataFrame:
    """(utm_source, date, clicks, users_<days>): distinct shoppers of the `days` calendar days ending on each date, from daily sketches."""
    period = Window.partitionBy("utm_source").orderBy(F.unix_date("date")).rangeBetween(1 - days, 0)
    users = F.hll_sketch_estimate(F.hll_union_agg("shoppers").over(period)).cast("bigint")
    return daily.select("utm_source", "date", "clicks", users.alias(f"users_{days}"))


def period_reach(daily: DataFrame, start: str, end: str) -> DataFrame:
    """(utm_source, clicks, users) of a period, both days included, from daily sketches."""
    return daily.where(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))).groupBy("utm_source").agg(
        F.sum("clicks").alias("clicks"), F.hll_sketch_estimate(F.hll_union_agg("shoppers")).cast("bigint").alias("users")
    )


def top_sources(clicks: DataFrame, k: int = 10) -> DataFrame:
    """(rank, utm_source, clicks): the k sources with most clicks, ties by
    name.  Counts are exact (a bounded-error answer is allowed, an exact one
    is the tightest)."""
    counts = _by_source(clicks).agg(F.count(F.lit(1)).cast("bigint").alias("clicks"))
    order = [F.col("clicks").desc(), F.col("utm_source").asc()]
    best = counts.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "utm_source", "clicks")


def _plain(name):
    """A name without white space around it, in lower case."""
    return F.lower(F.regexp_replace(name, r"\A[ \t-\r]+|[ \t-\r]+\z", ""))


def resolve_sources(clicks: DataFrame, partners: DataFrame) -> DataFrame:
    """(utm_source, match, partner_id, clicks): each spelling's partner, by the exact name or else without regard to case and outer white space."""
    counts = _by_source(clicks).agg(F.count(F.lit(1)).cast("bigint").alias("clicks"))
    named = partners.where(F.col("partner_name").isNotNull())
    exact = named.groupBy(F.col("partner_name").alias("utm_source")).agg(F.min("partner_id").alias("same"))
    alike = named.groupBy(_plain(F.col("partner_name")).alias("plain")).agg(F.min("partner_id").alias("alike"))
    found = counts.join(exact, "utm_source", "left").withColumn("plain", _plain(F.col("utm_source"))).join(alike, "plain", "left")
    match = F.when(F.col("same").isNotNull(), "exact").when(F.col("alike").isNotNull(), "spelling").otherwise("unknown")
    return found.select("utm_source", match.alias("match"), F.coalesce("same", "alike").alias("partner_id"), "clicks")


def shopper_retention(clicks: DataFrame) -> DataFrame:
    """(cohort_month, utm_source, month_number, cohort_size, active_shoppers): who comes back, by month and source of the first click."""
    known = clicks.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).withColumn("month", F.trunc("date", "month"))
    # Spark keeps each task's first click of a shopper before it moves any.
    order = Window.partitionBy("user_id").orderBy("event_time", "click_id")
    first = known.withColumn("nth", F.row_number().over(order)).where("nth = 1").select("user_id", "utm_source", F.col("month").alias("cohort_month"))
    number = lambda month: F.round(F.months_between(month, F.col("cohort_month"))).cast("int")
    active = known.select("user_id", "month").distinct().join(first, "user_id").groupBy(
        "cohort_month", "utm_source", number(F.col("month")).alias("month_number")
    ).agg(F.count(F.lit(1)).alias("active_shoppers"))
    last = known.select(F.max("month")).scalar()
    sizes = active.where("month_number = 0").select(
        "cohort_month", "utm_source", F.explode(F.sequence(F.lit(0), number(last))).alias("month_number"), F.col("active_shoppers").alias("cohort_size")
    )
    # Months without returning shoppers come from the sizes alone.
    both = sizes.withColumn("active_shoppers", F.lit(0)).unionByName(active.withColumn("cohort_size", F.lit(0)))
    return both.groupBy("cohort_month", "utm_source", "month_number").agg(
        F.sum("cohort_size").cast("bigint").alias("cohort_size"), F.sum("active_shoppers").cast("bigint").alias("active_shoppers")
    )
