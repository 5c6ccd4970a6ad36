"""Incremental load: folds a new batch of clicks into a stored warehouse.

Unseen sources and (source, campaign) pairs are appended to the masters, ids
unchanged.  The batch's daily traffic and conversions are added to the rows that
its campaign-days already have; only days without a row get one, so joining the
two never counts a click twice.  A batch has a name, and is folded in once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.operators.masters import upsert_campaigns, upsert_partners
from clickyield.operators.numbering import number_rows
from clickyield.operators.rollups import daily_conversion_totals, daily_click_counts, TRAFFIC_KEYS
from clickyield.operators.enrichment import estimate_impressions
from clickyield.session import checkpoint_root
from clickyield.sources.versions import WHOLE, Stored, commit, current_version, read_stored, write_by_date, write_whole
from clickyield.sources.warehouse import TABLES, Warehouse, row_count_summary


def campaign_lookup(partners: DataFrame, campaigns: DataFrame) -> DataFrame:
    """(utm_source, campaign_name, campaign_id) for every known pair."""
    owner = partners.where(F.col("partner_name").isNotNull()).groupBy(
        F.col("partner_name").alias("utm_source")
    ).agg(F.min("partner_id").alias("partner_id"))
    camp = campaigns.groupBy("partner_id", "campaign_name").agg(F.min("campaign_id").alias("campaign_id"))
    return owner.join(camp, "partner_id", "inner").select("utm_source", "campaign_name", "campaign_id")


def _fold(existing: DataFrame, new: DataFrame, keys: list[str], sums: list[str], id_col: str) -> DataFrame:
    """The rows of new's dates with new's sums added: to the row with the smallest id of equal keys, else as a new row.

    Without ids, rows of equal keys become one.
    """
    checkpoint_root(new.sparkSession)
    types = dict(existing.dtypes)
    dates = new.select("date").distinct()
    touched = existing.join(dates, "date", "left_semi")
    if id_col not in types:
        summed = touched.select(*keys, *sums).union(new.select(*keys, *sums)).groupBy(*keys).agg(*(F.sum(c).alias(c) for c in sums))
        return summed.select(*((F.col(c) if c in summed.columns else F.lit(None)).cast(types[c]).alias(c) for c in existing.columns))
    first = touched.groupBy(*keys).agg(F.min(id_col).alias(id_col))
    placed = new.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in sums)).join(first, keys, "left").checkpoint(eager=True)
    more = placed.where(F.col(id_col).isNotNull()).select(id_col, F.struct(*sums).alias("_more"))
    added = lambda c: F.when(F.col("_more").isNull(), F.col(c)).otherwise(F.coalesce(F.col(c), F.lit(0)) + F.col(f"_more.{c}"))
    grown = touched.join(more, id_col, "left").select(
        *((added(c) if c in sums else F.col(c)).cast(types[c]).alias(c) for c in existing.columns)
    )
    numbered = number_rows(placed.where(F.col(id_col).isNull()).drop(id_col), keys, "_rank")
    top = F.coalesce(existing.select(F.max(id_col)).scalar(), F.lit(0))
    fresh = numbered.withColumn(id_col, F.col("_rank") + top)
    return grown.unionByName(
        fresh.select(*((F.col(c) if c in fresh.columns else F.lit(None)).cast(types[c]).alias(c) for c in existing.columns))
    )


def _stored_by_date(spark: SparkSession, root: str, name: str, stored: Stored) -> Stored:
    return write_by_date(read_stored(spark, root, stored), root, name) if WHOLE in stored.parts else stored


def merge_and_store(spark: SparkSession, root: str, clicks: DataFrame, batch: str, seed: int = 42) -> DataFrame:
    """Folds the batch of clean clicks into the warehouse stored under `root`.

    Returns (table, existing_rows, added_rows, n_rows).  The new tables and the note
    that they have this batch become visible in one step; a batch that `root` has
    already changes nothing.  Only the batch's dates are written again, once the warehouse is stored by date.
    """
    base = current_version(spark, root)
    if base is None:
        raise ValueError(f"{root} holds no stored warehouse to merge into")
    old = {name: base.tables[name] for name in TABLES}
    new = old
    if batch not in base.batches:
        wh = Warehouse(**{name: read_stored(spark, root, t) for name, t in old.items()})
        partners = write_whole(upsert_partners(wh.partners, clicks, seed), root, "partners")
        known = read_stored(spark, root, partners)
        campaigns = write_whole(upsert_campaigns(wh.campaigns, known, clicks, seed), root, "campaigns")
        lookup = campaign_lookup(known, read_stored(spark, root, campaigns)).withColumnRenamed("campaign_name", "utm_campaign")
        on = ["utm_source", "utm_campaign"]
        traffic = estimate_impressions(daily_click_counts(clicks), TRAFFIC_KEYS, seed=seed).join(lookup, on)
        conversions = daily_conversion_totals(clicks, seed=seed).join(lookup, on)
        new = {"partners": partners, "campaigns": campaigns}
        for name, more, keys, sums, id_col in (
            ("traffic", traffic.withColumnRenamed("utm_medium", "channel"), ["campaign_id", "date", "device_type", "channel"],
             ["impressions", "clicks"], "traffic_id"),
            ("conversions", conversions, ["campaign_id", "date"], ["orders", "revenue", "commission_paid"], "conversion_id"),
        ):
            dated = _stored_by_date(spark, root, name, old[name])
            folded = write_by_date(_fold(read_stored(spark, root, dated), more, keys, sums, id_col), root, name)
            new[name] = Stored(dated.schema, dated.parts | folded.parts)
        commit(spark, root, new, base, (batch,))

    def count(tables: dict[str, Stored], name: str) -> DataFrame:
        return row_count_summary(spark, {n: read_stored(spark, root, t) for n, t in tables.items()}).withColumnRenamed("n_rows", name)

    counts = count(old, "existing_rows").join(count(new, "n_rows"), "table")
    return counts.select("table", "existing_rows", (F.col("n_rows") - F.col("existing_rows")).alias("added_rows"), "n_rows")
