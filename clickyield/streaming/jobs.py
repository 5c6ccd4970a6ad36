"""Runnable streaming jobs over a data folder.

Each streams the folder's click log (`click_log*.parquet`, files or folders)
through its query until all arrived data is processed, and returns the resulting
table.  Given a work folder, it keeps its progress and output there: the next
call with the same folder goes on where this one, or a stopped one, ended.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickyield.session import new_work_dir
from clickyield.sources.schemas import CLICK_LOG
from clickyield.streaming import clicks as sc

# Bounds a micro-batch, and with it the work that a failure repeats.
FILES_PER_BATCH = 200


def _run(spark: SparkSession, root: str, purpose: str, start, result, work: str | None) -> DataFrame:
    work = work or new_work_dir(spark, purpose)
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    log = os.path.join(root, "click_log*.parquet")
    spark.read.schema(CLICK_LOG).parquet(log)  # a stream would wait for a missing log; this raises
    start(sc.read_click_stream(spark, log, FILES_PER_BATCH), out, checkpoint).awaitTermination()
    return result(spark, out)


def stream_click_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Daily click counts per source, campaign, device and medium; malformed clicks go to a quarantine table beside them."""
    return _run(spark, root, "stream-click-counts", sc.start_click_counts, sc.click_counts, work)


def stream_daily_conversions(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Daily simulated orders, revenue and commission per source and campaign, as a stream."""
    return _run(spark, root, "stream-conversions", sc.start_daily_conversions, sc.daily_conversions, work)


def stream_hourly_source_clicks(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Clicks per source and event-time hour, late clicks included, as a stream."""
    return _run(spark, root, "stream-hourly", sc.start_hourly_source_clicks, sc.hourly_source_clicks, work)


def stream_click_quarantine(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Clicks with malformed timestamps appended to a quarantine table as a stream."""
    return _run(spark, root, "stream-quarantine", sc.start_quarantine, sc.quarantine_table, work)
