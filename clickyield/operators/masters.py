"""Merging new click-log members into existing partner and campaign masters.

Existing rows and ids never change; unseen members are appended with ids
after the current maximum, numbered by their first click (smallest click_id).
Running a merge again with the same clicks adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.operators.dimensions import (
    assign_variants,
    assign_verticals,
    campaign_members,
    partner_members,
)
from clickyield.operators.numbering import number_rows

PARTNER_COLUMNS = ["partner_id", "partner_name", "vertical", "tier"]
CAMPAIGN_COLUMNS = ["campaign_id", "partner_id", "campaign_name", "vertical", "start_date", "end_date", "landing_page_variant"]


def _with_columns(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    return df.select(*[
        (F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in columns.items()
    ])


def _max_id(df: DataFrame, col: str) -> F.Column:
    return F.coalesce(df.select(F.max(col)).scalar(), F.lit(0))


def new_partners(partners: DataFrame, clicks: DataFrame, seed: int = 42) -> DataFrame:
    """Sources of `clicks` absent from `partners` (exact name match), as new
    partner rows with fresh ids and a drawn vertical; tier is NULL."""
    members = partner_members(clicks).where(F.col("partner_name").isNotNull())
    known = partners.select(F.col("partner_name").alias("_n")).where(F.col("_n").isNotNull()).distinct()
    unseen = members.join(known, members["partner_name"] == known["_n"], "left_anti")
    numbered = number_rows(unseen, ["first_seen"], "_rank")
    fresh = numbered.select(
        (F.col("_rank") + _max_id(partners, "partner_id")).cast("bigint").alias("partner_id"),
        "partner_name",
    )
    return assign_verticals(fresh, seed=seed).withColumn("tier", F.lit(None).cast("string"))


def upsert_partners(partners: DataFrame, clicks: DataFrame, seed: int = 42) -> DataFrame:
    """Every partners row unchanged plus the unseen sources as new partners."""
    types = {"partner_id": "bigint", "partner_name": "string", "vertical": "string", "tier": "string"}
    return _with_columns(partners, types).unionByName(_with_columns(new_partners(partners, clicks, seed), types))


def new_campaigns(campaigns: DataFrame, partners: DataFrame, clicks: DataFrame, seed: int = 42) -> DataFrame:
    """Unseen (source, campaign) pairs of known partners as new campaign rows.

    A source's partner is the smallest partner_id with that exact name.  A
    pair is known when a campaigns row has that partner_id and name.
    """
    owner = partners.where(F.col("partner_name").isNotNull()).groupBy(
        F.col("partner_name").alias("utm_source")
    ).agg(F.min("partner_id").alias("partner_id"))
    pairs = campaign_members(clicks).where(F.col("utm_source").isNotNull() & F.col("campaign_name").isNotNull())
    owned = pairs.join(owner, "utm_source", "inner")
    known = campaigns.select(F.col("partner_id").alias("_p"), F.col("campaign_name").alias("_c")).distinct()
    unseen = owned.join(
        known, (owned["partner_id"] == known["_p"]) & (owned["campaign_name"] == known["_c"]), "left_anti"
    )
    numbered = number_rows(unseen, ["first_seen"], "_rank")
    fresh = numbered.select(
        (F.col("_rank") + _max_id(campaigns, "campaign_id")).cast("bigint").alias("campaign_id"),
        "partner_id",
        "utm_source",
        "campaign_name",
    )
    return assign_variants(fresh, seed=seed).drop("utm_source")


def upsert_campaigns(campaigns: DataFrame, partners: DataFrame, clicks: DataFrame, seed: int = 42) -> DataFrame:
    """Every campaigns row unchanged plus the unseen pairs of known partners."""
    types = {
        "campaign_id": "bigint", "partner_id": "bigint", "campaign_name": "string", "vertical": "string",
        "start_date": "date", "end_date": "date", "landing_page_variant": "string",
    }
    fresh = new_campaigns(campaigns, partners, clicks, seed)
    return _with_columns(campaigns, types).unionByName(_with_columns(fresh, types))
