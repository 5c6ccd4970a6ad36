"""Credits sales to the traffic sources along each shopper's way to them.

A journey is the run of a shopper's clicks up to and including a sale; the next
click begins another.  So a click's journey is known by the number of the shopper's sales
before it.  That number is counted in two steps, by hour and then within the
hour: a shopper with millions of clicks, such as a crawler, is spread over as many tasks as it has
active hours, and no task sorts all of its clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyield.operators.enrichment import simulate_conversions


def with_journeys(clicks: DataFrame) -> DataFrame:
    """(user_id, event_time, click_id, is_sale, ...) clicks of known shoppers, with their `nth` place among a shopper's
    clicks and `journey`, the number of sales before them."""
    hourly = clicks.withColumn("hour", F.date_trunc("hour", "event_time"))
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hourly.groupBy("user_id", "hour").agg(F.count_if("is_sale").alias("sales"), F.count(F.lit(1)).alias("clicks")).select(
        "user_id", "hour", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("sales", "clicks"))
    )
    within = Window.partitionBy("user_id", "hour").orderBy("event_time", "click_id")
    sale = F.col("is_sale").cast("int")
    numbered = hourly.withColumn("in_hour", F.row_number().over(within)).withColumn("sold_in_hour", F.sum(sale).over(within) - sale)
    return numbered.join(before, ["user_id", "hour"]).select(
        *clicks.columns, (F.col("clicks") + F.col("in_hour")).alias("nth"), (F.col("sales") + F.col("sold_in_hour")).alias("journey")
    )


def journey_attribution(clicks: DataFrame, seed: int = 42) -> DataFrame:
    """Per utm_source: its clicks in journeys (touches), its sales, and the revenue credited to it by first, last and equal touch.

    `clicks` are clean clicks; those without a time are left out.  A click without a
    user_id is a shopper of its own.  Sales and their revenue are simulated from the prices.
    """
    timed = simulate_conversions(clicks.where(F.col("event_time").isNotNull()), seed=seed).select(
        "user_id", "click_id", "event_time", "utm_source", F.col("is_converted").alias("is_sale"), "revenue"
    )
    # A journey's clicks by source: few rows, however many clicks it has.
    parts = with_journeys(timed.where(F.col("user_id").isNotNull())).groupBy("user_id", "journey", "utm_source").agg(
        F.count(F.lit(1)).alias("touches"),
        F.count_if("is_sale").alias("sales"),
        F.sum("revenue").alias("revenue"),
        F.min("nth").alias("first"),
    )
    journey = Window.partitionBy("user_id", "journey")
    whole = parts.select(
        "utm_source", "touches", "sales", F.col("revenue").alias("last_touch"),
        F.sum("sales").over(journey).alias("ended"),
        F.sum("revenue").over(journey).alias("paid"),
        F.sum("touches").over(journey).alias("length"),
        (F.col("first") == F.min("first").over(journey)).alias("opened"),
    ).where("ended > 0")
    credited = whole.select(
        "utm_source", "touches", "sales",
        F.when(F.col("opened"), F.col("paid")).otherwise(0).alias("first_touch"), "last_touch",
        (F.col("paid").cast("double") * F.col("touches") / F.col("length")).alias("linear"),
    )
    alone = timed.where(F.col("user_id").isNull() & F.col("is_sale")).select(
        "utm_source", F.lit(1).alias("touches"), F.lit(1).alias("sales"),
        F.col("revenue").alias("first_touch"), F.col("revenue").alias("last_touch"), F.col("revenue").cast("double").alias("linear"),
    )
    return credited.unionByName(alone).groupBy("utm_source").agg(
        F.sum("touches").cast("bigint").alias("touches"),
        F.sum("sales").cast("bigint").alias("sales"),
        F.sum("first_touch").cast("double").alias("first_touch_revenue"),
        F.sum("last_touch").cast("double").alias("last_touch_revenue"),
        F.sum("linear").alias("linear_revenue"),
    )
