"""Full-refresh ingestion: raw clicks -> warehouse.

Steps:
 1. validate and deduplicate the raw clicks in one scan and one shuffle,
    writing a table partitioned by status: clean clicks (one per click_id,
    missing tokens as NULL, parsed date, only the columns ingestion needs)
    and quarantined clicks (malformed timestamps, raw columns kept);
 2. build partners and campaigns from one checkpointed aggregate per
    (source, campaign) pair (dense ids by first click, drawn vertical and
    variant), daily traffic with estimated impressions, and daily simulated
    conversions - each an aggregate combined map-side before any join;
 3. write the four warehouse tables and the quarantine, make them the folder's
    current version in one step, and return the load summary.

CSV exports (lines or files) take the same route after parsing, with
unreadable lines quarantined as well.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.functions.missing import missing_to_null
from clickyield.operators.clicks import QUARANTINE_REASON, normalize_missing, with_click_time
from clickyield.operators.dimensions import (
    assign_variants,
    assign_verticals,
    build_campaigns,
    campaign_members,
    partners_from_campaign_members,
)
from clickyield.operators.numbering import number_rows
from clickyield.operators.rollups import daily_conversions, daily_traffic
from clickyield.session import checkpoint_root, new_work_dir
from clickyield.sources.click_files import bind_export_columns, split_export_lines
from clickyield.sources.csv_records import read_csv_records
from clickyield.sources.versions import Stored, Version, commit, read_stored, write_whole
from clickyield.sources.warehouse import TABLES, Warehouse, row_count_summary, type_warehouse

INGEST_COLUMNS = ["click_id", "date", "utm_source", "utm_campaign", "device_type", "utm_medium", "product_price"]


def build_warehouse(clicks: DataFrame, seed: int = 42) -> Warehouse:
    """The four warehouse tables from clean clicks (lazy DataFrames).

    Both dimensions come from one aggregate of the clicks per (source,
    campaign) pair, written once to the shared checkpoint folder; partners
    are reduced from it."""
    checkpoint_root(clicks.sparkSession)
    members = campaign_members(clicks).checkpoint(eager=True)
    partners = number_rows(partners_from_campaign_members(members), ["first_seen"], "partner_id")
    partners = assign_verticals(partners.select("partner_id", "partner_name"), seed=seed)
    campaigns = assign_variants(build_campaigns(partners=partners, members=members), seed=seed)
    traffic = daily_traffic(clicks, campaigns, impressions=True, seed=seed)
    conversions = daily_conversions(clicks, campaigns, seed=seed)
    return Warehouse(
        partners=partners.select("partner_id", "partner_name", "vertical"),
        campaigns=campaigns.select("campaign_id", "partner_id", "campaign_name", "landing_page_variant"),
        traffic=traffic.select("campaign_id", "date", "device_type", "channel", "impressions", "clicks"),
        conversions=conversions,
    )


@dataclass
class IngestResult:
    root: str
    version: Version
    warehouse: Warehouse
    quarantine: DataFrame
    summary: DataFrame


def store_warehouse(clean: DataFrame, quarantine: DataFrame, root: str, seed: int) -> dict[str, Stored]:
    """Builds and writes the warehouse tables and the quarantine; readers of `root` don't see them before a commit."""
    wh = build_warehouse(clean, seed=seed)
    tables = wh.tables() | {"quarantine": quarantine}
    dated = {n: tables[n].sortWithinPartitions("date") for n in ("traffic", "conversions")}
    return {n: write_whole(df, root, n) for n, df in (tables | dated).items()}


def stored_warehouse(spark: SparkSession, root: str, stored: dict[str, Stored]) -> Warehouse:
    """The four tables, typed, as written by `store_warehouse`."""
    return type_warehouse(Warehouse(**{n: read_stored(spark, root, stored[n]) for n in TABLES}))


def _ingested(spark: SparkSession, clean: DataFrame, quarantine: DataFrame, root: str, seed: int) -> IngestResult:
    stored = store_warehouse(clean, quarantine, root, seed)
    version = commit(spark, root, stored)
    tables = {n: read_stored(spark, root, t) for n, t in stored.items()}
    return IngestResult(root, version, stored_warehouse(spark, root, stored), tables["quarantine"], row_count_summary(spark, tables))


def _validated_clicks(raw_clicks: DataFrame) -> DataFrame:
    """One row per click with a status of 'clean' or 'quarantine', from one
    scan and one dedupe shuffle of the raw log.

    Clean rows carry the ingestion columns with missing tokens read as NULL
    (other raw columns NULL); quarantined rows carry every raw column as
    delivered.  Copies of a click are identical, so they share a status and
    the exact-row distinct keeps one.
    """
    timed = with_click_time(raw_clicks)
    bad = F.col("malformed")
    text = {f.name for f in raw_clicks.schema.fields if f.dataType.typeName() == "string"}
    cols = []
    for c in raw_clicks.columns:
        if c == "click_id":
            cols.append(F.col(c))
        elif c in INGEST_COLUMNS:
            cleaned = missing_to_null(F.col(c)) if c in text else F.col(c)
            cols.append(F.when(bad, F.col(c)).otherwise(cleaned).alias(c))
        else:
            cols.append(F.when(bad, F.col(c)).alias(c))
    status = F.when(bad, F.lit("quarantine")).otherwise(F.lit("clean")).alias("status")
    return timed.select(*cols, F.col("event_time"), F.col("date"), status).distinct()


def split_click_log(raw_clicks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean clicks, quarantine), stored once as one table partitioned by status, from one reading of the raw log."""
    spark, validated = raw_clicks.sparkSession, _validated_clicks(raw_clicks)
    path = new_work_dir(spark, "validated-clicks")
    validated.write.partitionBy("status").parquet(path)
    stored = spark.read.schema(validated.schema).parquet(path)
    clean = stored.where(F.col("status") == "clean").select(*INGEST_COLUMNS)
    reason = F.lit(QUARANTINE_REASON).alias("reason")
    return clean, stored.where(F.col("status") == "quarantine").select(*raw_clicks.columns, reason)


def ingest_clicks(spark: SparkSession, raw_clicks: DataFrame, root: str, seed: int = 42) -> IngestResult:
    """Full refresh of the warehouse in the folder `root` from raw clicks.

    The new tables take the place of the folder's earlier ones all at once, when
    all of them are written.
    """
    return _ingested(spark, *split_click_log(raw_clicks), root, seed)


def split_export_clicks(click_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean clicks, quarantine) from CSV export records (file_name, line_no, line).

    Quarantine holds (file_name, line_no, line, reason): unreadable lines
    (broken quoting or a field count differing from the header's) and lines
    with a malformed timestamp.  Lines repeating a click_id keep the first
    by (file_name, line_no).

    The lines are parsed once, into a stored table that keeps the text of those
    that may be quarantined.
    """
    spark = click_files.sparkSession
    timed = with_click_time(bind_export_columns(split_export_lines(click_files)))
    suspect = (F.col("status") != "ok") | F.col("malformed")
    path = new_work_dir(spark, "export-lines")
    timed.withColumn("line", F.when(suspect, F.col("line"))).write.parquet(path)
    rows = spark.read.parquet(path)
    readable = rows.where(F.col("status") == "ok").drop("status")
    rest = F.struct(*(c for c in readable.columns if c != "click_id"))
    # A line without an id is a click of its own.
    own = F.when(F.col("click_id").isNull(), F.struct("file_name", "line_no"))
    first = readable.groupBy("click_id", own.alias("own")).agg(F.min(rest).alias("first")).select("click_id", "first.*")
    reported = ["file_name", "line_no", "line"]
    unreadable = rows.where(F.col("status") != "ok").select(*reported, F.lit("unreadable_line").alias("reason"))
    malformed = first.where("malformed").select(*reported, F.lit(QUARANTINE_REASON).alias("reason"))
    return normalize_missing(first.where("not malformed").drop("malformed", "line")), unreadable.unionByName(malformed)


def ingest_click_exports(spark: SparkSession, click_files: DataFrame, root: str, seed: int = 42) -> IngestResult:
    """Full refresh of the warehouse in the folder `root` from CSV export records (file_name, line_no, line)."""
    clean, quarantine = split_export_clicks(click_files)
    # Read several times: once for each dimension and rollup.
    path = new_work_dir(spark, "export-clicks")
    clean.select(*INGEST_COLUMNS).write.parquet(path)
    return _ingested(spark, spark.read.parquet(path), quarantine, root, seed)


def ingest_click_csv(spark: SparkSession, path: str, root: str, seed: int = 42) -> IngestResult:
    """Full refresh of the warehouse in the folder `root` from the CSV export files under `path`, each with its own header."""
    return ingest_click_exports(spark, read_csv_records(spark, path), root, seed)
