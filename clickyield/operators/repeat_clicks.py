"""Tells a shopper's counted clicks from rapid repeats.

A click counts if it comes a full window after the latest one of the same shopper and
source that counted.  So whether it counts depends on all clicks before it, and a crawler that never
pauses has one chain through its whole history.  No task follows such a chain:

* Time is cut into blocks as long as the window.  A block's first click counts for
  certain if the window before it is empty.
* From every click, the next one to count if this one does lies in one of the two
  blocks that follow.  Each block finds these steps by itself.
* Steps are joined with themselves, so that they double in length: a
  chain of n counted clicks takes log2(n) rounds, spread by shopper and time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickyield.session import checkpoint_root

WINDOW_SECONDS = 30 * 60


def _micros(time: str) -> Column:
    """A zone-free time as microseconds since 1970."""
    seconds = (F.unix_date(F.to_date(time)) * 24 + F.hour(time)).cast("bigint") * 3600 + F.minute(time) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("second"), time) * 1_000_000).cast("bigint")


def _known() -> Column:
    return F.col("user_id").isNotNull() & F.col("event_time").isNotNull()


def _shopper_times(clicks: DataFrame) -> DataFrame:
    """(who, at, clicks, click_id): the times of each shopper's clicks on a source, their number and the one that may count."""
    who = F.struct("utm_source", "user_id").alias("who")  # equal where both sources are NULL
    return clicks.where(_known()).groupBy(who, _micros("event_time").alias("at")).agg(
        F.count(F.lit(1)).alias("clicks"), F.min("click_id").alias("click_id")
    )


def _steps(times: DataFrame, blocks: DataFrame, window: int) -> DataFrame:
    """(who, at, to): the time that counts next if `at` counts, unless that one opens a chain."""
    block = F.floor(F.col("at") / window)
    own = times.select("who", block.alias("block"), "at", F.col("at").alias("click"), F.lit(None).cast("bigint").alias("asker"))
    # A block's first click is the next one for whoever finds none in the block before.
    later = blocks.where("not opens").select("who", F.col("block") - 1, "first", "first", F.lit(None).cast("bigint"))
    asked = times.select("who", block + 1, F.col("at") + window, F.lit(None).cast("bigint"), "at")
    back = Window.partitionBy("who", "block").orderBy(F.desc("at"), F.desc_nulls_last("click"))
    found = own.union(later).union(asked).withColumn("to", F.last("click", ignorenulls=True).over(back))
    return found.where("asker is not null and to is not null").select("who", F.col("asker").alias("at"), "to")


def counted_times(times: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Distinct (who, at in microseconds) -> those at which a click counts."""
    checkpoint_root(times.sparkSession)
    window = window_seconds * 1_000_000
    along = Window.partitionBy("who").orderBy("block")
    before = F.lag("last").over(along)
    blocks = (
        times.groupBy("who", F.floor(F.col("at") / window).alias("block")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .withColumn("opens", before.isNull() | (F.col("first") - before >= window))
        .checkpoint(eager=True)
    )
    opening = blocks.where("opens").select("who", F.col("first").alias("at"))
    steps = _steps(times, blocks, window).checkpoint(eager=True)
    # Openings that lead nowhere stay out of the rounds.
    reached = opening.join(steps, ["who", "at"], "left_semi")
    while not steps.isEmpty():
        further = reached.join(steps, ["who", "at"]).select("who", F.col("to").alias("at"))
        reached = reached.union(further).distinct().checkpoint(eager=True)
        beyond = steps.select("who", F.col("at").alias("to"), F.col("to").alias("beyond"))
        steps = steps.join(beyond, ["who", "to"]).select("who", "at", F.col("beyond").alias("to")).checkpoint(eager=True)
    return opening.union(reached).distinct()


def without_repeat_clicks(clicks: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """The clean clicks that count, columns unchanged; those without a shopper or a time all do."""
    checkpoint_root(clicks.sparkSession)
    times = _shopper_times(clicks).checkpoint(eager=True)
    counted = times.join(counted_times(times.select("who", "at"), window_seconds), ["who", "at"]).select("click_id")
    return clicks.where(_known()).join(counted, "click_id", "left_semi").select(clicks.columns).union(clicks.where(~_known()))


def repeat_click_report(clicks: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """(utm_source, clicks, counted_clicks, repeat_clicks, repeat_shoppers) of clean clicks."""
    checkpoint_root(clicks.sparkSession)
    times = _shopper_times(clicks).drop("click_id").checkpoint(eager=True)
    counted = counted_times(times.select("who", "at"), window_seconds)
    shoppers = times.select("who", "clicks", F.lit(0).alias("counted")).union(counted.select("who", F.lit(0), F.lit(1)))
    totals = shoppers.groupBy("who").agg(F.sum("clicks").alias("clicks"), F.sum("counted").alias("counted"))
    unknown = clicks.where(~_known()).groupBy("utm_source").agg(F.count(F.lit(1)).alias("clicks"))
    every = totals.select("who.utm_source", "clicks", "counted").union(unknown.select("utm_source", "clicks", "clicks"))
    return every.groupBy("utm_source").agg(
        F.sum("clicks").alias("clicks"),
        F.sum("counted").alias("counted_clicks"),
        F.sum(F.col("clicks") - F.col("counted")).alias("repeat_clicks"),
        F.count_if(F.col("clicks") > F.col("counted")).alias("repeat_shoppers"),
    )
