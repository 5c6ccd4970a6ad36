"""Partner and campaign dimensions built from clean clicks.

A partner is a distinct utm_source and a campaign a distinct
(utm_source, utm_campaign) pair; NULL counts as a member.  Text compares
exactly.  Ids number the members 1, 2, ... by the smallest click_id among
their clicks, so they are reproducible whatever the file or partition order.
Each dimension is reduced by a map-side-combined aggregate before anything is
sorted, so a hot source costs no more than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickyield.functions.draws import keyed_uniform, pick_label
from clickyield.operators.numbering import number_rows

# Verticals a partner can be labelled with, in draw order.
VERTICALS = ["Tech", "Fashion", "Home", "Beauty", "Finance"]
# Landing-page variants; a draw below 0.5 gives the first.
VARIANTS = ["A", "B"]


def partner_members(clicks: DataFrame, order_by: str = "click_id") -> DataFrame:
    """(partner_name, first_seen): one row per distinct utm_source."""
    return clicks.groupBy(F.col("utm_source").alias("partner_name")).agg(
        F.min(order_by).alias("first_seen")
    )


def partners_from_campaign_members(members: DataFrame) -> DataFrame:
    """(partner_name, first_seen) from campaign members: a source's first
    click is the earliest first click of its (source, campaign) pairs, so
    both dimensions come from one aggregate over the clicks."""
    return members.groupBy(F.col("utm_source").alias("partner_name")).agg(F.min("first_seen").alias("first_seen"))


def build_partners(clicks: DataFrame, order_by: str = "click_id") -> DataFrame:
    """(partner_id, partner_name) numbered by first appearance."""
    numbered = number_rows(partner_members(clicks, order_by), ["first_seen"], "partner_id")
    return numbered.select("partner_id", "partner_name")


def assign_verticals(partners: DataFrame, seed: int = 42) -> DataFrame:
    """Adds a vertical drawn from VERTICALS, keyed on the partner name."""
    u = keyed_uniform("vertical", F.col("partner_name"), seed=seed)
    return partners.withColumn("vertical", pick_label(u, VERTICALS))


def campaign_members(clicks: DataFrame, order_by: str = "click_id") -> DataFrame:
    """(utm_source, campaign_name, first_seen): one row per distinct pair."""
    return clicks.groupBy("utm_source", F.col("utm_campaign").alias("campaign_name")).agg(
        F.min(order_by).alias("first_seen")
    )


def build_campaigns(
    clicks: DataFrame | None = None,
    partners: DataFrame | None = None,
    order_by: str = "click_id",
    members: DataFrame | None = None,
) -> DataFrame:
    """(campaign_id, partner_id, utm_source, campaign_name) numbered by first appearance.

    partner_id is looked up by source with NULL matching NULL, so the NULL
    source's campaigns link to the NULL partner.  Pass `members` (from
    campaign_members) to reuse one aggregate of the clicks.
    """
    if members is None:
        members = campaign_members(clicks, order_by)
    if partners is None:
        partners = number_rows(partners_from_campaign_members(members), ["first_seen"], "partner_id")
    numbered = number_rows(members, ["first_seen"], "campaign_id")
    lookup = partners.select(F.col("partner_name").alias("_src"), "partner_id")
    return numbered.join(lookup, numbered["utm_source"].eqNullSafe(lookup["_src"]), "left").select(
        "campaign_id", "partner_id", "utm_source", "campaign_name"
    )


def assign_variants(campaigns: DataFrame, seed: int = 42) -> DataFrame:
    """Adds landing_page_variant A or B, keyed on (source, campaign name)."""
    u = keyed_uniform("variant", F.col("utm_source"), F.col("campaign_name"), seed=seed)
    return campaigns.withColumn(
        "landing_page_variant", F.when(u < 0.5, F.lit(VARIANTS[0])).otherwise(F.lit(VARIANTS[1]))
    )


def attach_campaign_id(
    clicks: DataFrame, campaigns: DataFrame, how: str = "left", salt_buckets: int = 16
) -> DataFrame:
    """clicks with the campaign_id of their (utm_source, utm_campaign) pair.

    Plain equality: a click with a NULL source or campaign gets NULL (left)
    or is dropped (inner).  The click side is salted on click_id and the
    lookup replicated per salt, so one hot pair is spread over
    `salt_buckets` tasks instead of one.
    """
    lookup = campaigns.select(
        F.col("utm_source").alias("_src"),
        F.col("campaign_name").alias("_cmp"),
        "campaign_id",
        F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))).alias("_salt"),
    )
    salted = clicks.withColumn("_salt", F.pmod(F.xxhash64("click_id"), F.lit(salt_buckets)).cast("int"))
    cond = (
        (salted["utm_source"] == lookup["_src"])
        & (salted["utm_campaign"] == lookup["_cmp"])
        & (salted["_salt"] == lookup["_salt"])
    )
    return salted.join(lookup, cond, how).drop("_src", "_cmp", "_salt")
