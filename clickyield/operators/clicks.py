"""Cleaning the click log.

A click can be delivered more than once (identical copies sharing a click_id),
text columns spell missing values as tokens, and some timestamps are
malformed.  Ingestion keeps one row per click_id, reads missing tokens as
NULL, parses the timestamp to a zone-free instant, and diverts clicks with a
malformed timestamp to quarantine.

Copies of a click are identical rows, so deduplication is an exact-row
distinct: a hash aggregate that Spark combines map-side before the shuffle
(even a click copied millions of times sends at most one row per map task)
and that never sorts.  Keying on click_id with first() would force a
sort-based aggregate, since string buffers cannot live in a hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.functions.missing import is_missing, missing_to_null
from clickyield.functions.timestamps import click_time, is_malformed_time

QUARANTINE_REASON = "malformed_timestamp"


def dedupe_clicks(clicks: DataFrame) -> DataFrame:
    """One row per click_id, columns unchanged.

    Relies on the click log's guarantee that rows sharing a click_id are
    identical copies (any projection that keeps click_id inherits it).
    """
    return clicks.distinct()


def normalize_missing(clicks: DataFrame) -> DataFrame:
    """Missing-value tokens in every text column read as NULL."""
    text = {f.name for f in clicks.schema.fields if f.dataType.typeName() == "string"}
    return clicks.select(
        *[missing_to_null(F.col(c)).alias(c) if c in text else F.col(c) for c in clicks.columns]
    )


def with_click_time(clicks: DataFrame, source: str = "timestamp") -> DataFrame:
    """Adds event_time (TIMESTAMP_NTZ), date, and malformed (bool)."""
    timed = clicks.withColumn("event_time", click_time(F.col(source)))
    return timed.withColumn("date", F.to_date(F.col("event_time"))).withColumn(
        "malformed", missing_to_null(F.col(source)).isNotNull() & F.col("event_time").isNull()
    )


def split_clicks(raw_clicks: DataFrame, columns: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(clean clicks, quarantine) from raw clicks.

    Clean clicks: one row per click_id with a missing or valid timestamp,
    missing tokens as NULL, plus event_time and date (restricted to
    `columns` when given).  Quarantine: one row per click_id with a malformed
    timestamp, raw columns unchanged plus a reason.

    Copies of a click are identical, so rows are validated, split and
    projected before the dedupe shuffle: each shuffle carries only the rows
    and columns its output needs.
    """
    timed = with_click_time(raw_clicks)
    keep = timed.where(~F.col("malformed")).drop("malformed")
    if columns is not None:
        keep = keep.select(*dict.fromkeys(["click_id", *columns, "event_time", "date"]))
    clean = dedupe_clicks(normalize_missing(keep))
    quarantine = dedupe_clicks(
        timed.where(F.col("malformed")).select(*raw_clicks.columns, F.lit(QUARANTINE_REASON).alias("reason"))
    )
    return clean, quarantine


def clean_clicks(raw_clicks: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per click with a missing or valid timestamp, missing tokens as NULL."""
    return split_clicks(raw_clicks, columns)[0]


def quarantine_clicks(raw_clicks: DataFrame) -> DataFrame:
    """One row per click with a malformed timestamp, raw columns plus a reason."""
    return split_clicks(raw_clicks)[1]


def click_dates(raw_clicks: DataFrame) -> DataFrame:
    """(click_id, event_time, date) for each click whose timestamp is missing or valid."""
    return clean_clicks(raw_clicks, []).select("click_id", "event_time", "date")


RULES = [
    "repeated_click",
    "missing_timestamp",
    "malformed_timestamp",
    "missing_source",
    "missing_campaign",
    "missing_device",
    "missing_medium",
    "missing_price",
]


def validate_clicks(raw_clicks: DataFrame) -> DataFrame:
    """(rule, n_rows): how many rows break each ingestion rule.

    repeated_click counts copies beyond the first per click_id; every other
    rule counts distinct click_ids.  Copies are identical, so one row per
    click is an exact-row distinct over the columns the rules read (a hash
    aggregate combined map-side); the raw row count is a scalar subquery.
    """
    cols = ["click_id", "timestamp", "utm_source", "utm_campaign", "device_type", "utm_medium", "product_price"]
    per_click = raw_clicks.select(*cols).distinct()
    raw_rows = raw_clicks.select(F.count(F.lit(1))).scalar()
    totals = per_click.agg(
        (raw_rows - F.count(F.lit(1))).alias("repeated_click"),
        F.count_if(is_missing("timestamp")).alias("missing_timestamp"),
        F.count_if(is_malformed_time("timestamp")).alias("malformed_timestamp"),
        F.count_if(is_missing("utm_source")).alias("missing_source"),
        F.count_if(is_missing("utm_campaign")).alias("missing_campaign"),
        F.count_if(is_missing("device_type")).alias("missing_device"),
        F.count_if(is_missing("utm_medium")).alias("missing_medium"),
        F.count_if(F.col("product_price").isNull()).alias("missing_price"),
    )
    pairs = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("n_rows")) for r in RULES])
    return totals.select(F.inline(pairs))
