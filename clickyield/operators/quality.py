"""Data-quality checks over the fact and key checks over the warehouse.

Fact checks (each one row: check, severity, n):
  1 clicks_exceed_impressions  CRITICAL  rows with clicks > impressions
  2 negative_money             CRITICAL  rows with revenue < 0 or commission < 0
  3 missing_values             WARNING   NULL cells over the 13 fact columns
  4 revenue_outliers           INFO      among rows with revenue > 0, those with
                                         |revenue - mean| / sample stddev > 3

The fact repeats every traffic row for each of its day's conversions and the other way
round.  `fact_findings` gives what the checks need without those rows: a traffic row's
or a conversion's own findings, with the number of fact rows that show them.  The checks take
either that or fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickyield.functions.money import MONEY
from clickyield.sources.schemas import FACT_COLUMNS
from clickyield.sources.warehouse import Warehouse

CHECKS = [
    (1, "clicks_exceed_impressions", "CRITICAL"),
    (2, "negative_money", "CRITICAL"),
    (3, "missing_values", "WARNING"),
    (4, "revenue_outliers", "INFO"),
]


def fact_findings(wh: Warehouse) -> DataFrame:
    """(date, vertical, n_rows, exceeding, negative, missing, revenue): what the fact's rows would show.

    A row with revenue stands for the `n_rows` fact rows that have it; the three
    counts are of fact rows and cells already.  Traffic and conversions meet only as day totals.
    """
    nulls = lambda columns: sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))
    traffic = wh.traffic.groupBy("campaign_id", "date").agg(
        F.count(F.lit(1)).alias("n_traffic"),
        F.count_if(F.col("clicks") > F.col("impressions")).alias("exceed"),
        F.sum(nulls(["date", "device_type", "channel", "clicks", "impressions"])).alias("empty"),
    )
    conversions = wh.conversions.groupBy("campaign_id", "date").agg(F.count(F.lit(1)).alias("n_conversions"))
    repeats = F.greatest(F.coalesce("n_conversions", F.lit(0)), F.lit(1))
    of_traffic = traffic.join(conversions, ["campaign_id", "date"], "left").select(
        "campaign_id", "date", (F.col("n_traffic") * repeats).alias("n_rows"), (F.col("exceed") * repeats).alias("exceeding"),
        F.lit(0).alias("negative"), (F.col("empty") * repeats).alias("missing"), F.lit(None).cast(MONEY).alias("revenue"),
        (F.col("n_traffic") * repeats).alias("n_named"),
    )
    below = F.coalesce(F.col("revenue") < 0, F.lit(False)) | F.coalesce(F.col("commission_paid") < 0, F.lit(False))
    of_conversions = wh.conversions.join(traffic, ["campaign_id", "date"]).select(
        "campaign_id", "date", F.col("n_traffic").alias("n_rows"), F.lit(0).alias("exceeding"),
        F.when(below, F.col("n_traffic")).otherwise(0).alias("negative"), F.lit(0).alias("missing"), F.col("revenue").cast(MONEY),
        F.lit(0).alias("n_named"),  # the same fact rows as its traffic's, whose empty names count there
    )
    owners = wh.campaigns.select("campaign_id", "partner_id", "campaign_name", "landing_page_variant").join(
        wh.partners.select("partner_id", "partner_name", "vertical"), "partner_id"
    )
    unnamed = owners.select("campaign_id", "vertical", nulls(["campaign_name", "landing_page_variant", "partner_name", "vertical"]).alias("unnamed"))
    return of_traffic.unionByName(of_conversions).join(unnamed, "campaign_id").select(
        "date", "vertical", "n_rows", "exceeding", "negative", (F.col("missing") + F.col("unnamed") * F.col("n_named")).alias("missing"), "revenue"
    )


def _total(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _clicks_exceed(fact: DataFrame) -> Column:
    return _total(F.col("exceeding") if "exceeding" in fact.columns else (F.col("clicks") > F.col("impressions")).cast("int"))


def _negative_money(fact: DataFrame) -> Column:
    return _total(
        F.col("negative") if "negative" in fact.columns else ((F.col("revenue") < 0) | (F.col("commission_paid") < 0)).cast("int")
    )


def _missing_cells(fact: DataFrame) -> Column:
    if "missing" in fact.columns:
        return _total(F.col("missing"))
    return _total(sum((F.col(c).isNull().cast("int") for c in FACT_COLUMNS), F.lit(0)))


def _outliers(fact: DataFrame, z: float) -> Column:
    n = F.col("n_rows") if "n_rows" in fact.columns else F.lit(1)
    revenue = F.col("revenue").cast("double")
    # Equal amounts together: the mean, the deviation and the count read a fraction of the rows.
    amounts = fact.where(F.col("revenue") > 0).groupBy(revenue.alias("x")).agg(F.sum(n).alias("n"))
    mean = amounts.select(F.try_divide(F.sum(F.col("x") * F.col("n")), F.sum("n"))).scalar()
    variance = amounts.select(F.try_divide(F.sum((F.col("x") - mean) ** 2 * F.col("n")), F.sum("n") - 1)).scalar()
    far = (F.col("revenue") > 0) & (variance > 0) & (F.try_divide(F.abs(revenue - mean), F.sqrt(variance)) > F.lit(z))
    return _total(F.when(far, n))


def _one(fact: DataFrame, name: str, severity: str, n: Column) -> DataFrame:
    return fact.agg(n.alias("n")).select(F.lit(name).alias("check"), F.lit(severity).alias("severity"), "n")


def check_clicks_exceed_impressions(fact: DataFrame) -> DataFrame:
    """One row: CRITICAL count of rows with clicks > impressions."""
    return _one(fact, "clicks_exceed_impressions", "CRITICAL", _clicks_exceed(fact))


def check_negative_money(fact: DataFrame) -> DataFrame:
    """One row: CRITICAL count of rows with negative revenue or commission."""
    return _one(fact, "negative_money", "CRITICAL", _negative_money(fact))


def check_missing_values(fact: DataFrame) -> DataFrame:
    """One row: WARNING count of NULL cells over the 13 fact columns."""
    return _one(fact, "missing_values", "WARNING", _missing_cells(fact))


def check_revenue_outliers(fact: DataFrame, z: float = 3.0) -> DataFrame:
    """One row: INFO count of positive-revenue rows more than z sample deviations out."""
    return _one(fact, "revenue_outliers", "INFO", _outliers(fact, z))


def quality_counts(fact: DataFrame, z: float = 3.0) -> DataFrame:
    """One row with the four counts, from a single pass over the fact."""
    return fact.agg(
        _clicks_exceed(fact).alias("clicks_exceed_impressions"),
        _negative_money(fact).alias("negative_money"),
        _missing_cells(fact).alias("missing_values"),
        _outliers(fact, z).alias("revenue_outliers"),
    )


_MESSAGES = {
    "clicks_exceed_impressions": "more clicks than impressions",
    "negative_money": "revenue or commission below zero",
    "missing_values": "empty cells",
    "revenue_outliers": "revenue over three deviations from the mean",
}


def quality_report(fact: DataFrame, z: float = 3.0) -> DataFrame:
    """(check_order, check, severity, n, message): one row per check that
    fired, in fixed order, or a single PASSED row when none did."""
    counts = quality_counts(fact, z)
    entries = []
    for order, name, severity in CHECKS:
        n = F.col(name)
        msg = F.concat(F.lit(f"[{severity}] {_MESSAGES[name]}: "), n.cast("string"))
        entries.append(F.struct(F.lit(order).alias("check_order"), F.lit(name).alias("check"),
                                F.lit(severity).alias("severity"), n.alias("n"), msg.alias("message")))
    none_fired = sum((F.col(name) for _, name, _ in CHECKS), F.lit(0)) == 0
    entries.append(F.struct(F.lit(0).alias("check_order"), F.lit("passed").alias("check"),
                            F.lit("PASSED").alias("severity"), F.lit(0).cast("bigint").alias("n"),
                            F.lit("[PASSED] no check fired").alias("message")))
    rows = counts.select(none_fired.alias("_none"), F.inline(F.array(*entries)))
    keep = ((F.col("check_order") > 0) & (F.col("n") > 0)) | ((F.col("check_order") == 0) & F.col("_none"))
    return rows.where(keep).select(F.col("check_order").cast("int"), "check", "severity", "n", "message")


def _duplicates(df: DataFrame, key: str) -> DataFrame:
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > 1)
    return repeated.agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def _orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose key is in no parent row.  Child rows are counted per
    key first (combined map-side), so the anti join sees one row per key and
    a key holding a large share of the rows cannot skew it."""
    per_key = child.groupBy(F.col(key).alias("_c")).agg(F.count(F.lit(1)).alias("_rows"))
    keys = parent.select(F.col(parent_key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    missing = per_key.join(keys, per_key["_c"] == keys["_k"], "left_anti")
    return missing.agg(F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n"))


def check_keys(wh: Warehouse) -> DataFrame:
    """(check, n): duplicate dimension ids and names, and dangling foreign keys.
    NULL keys are never duplicates and always orphans."""
    parts = [
        ("duplicate_partner_ids", _duplicates(wh.partners, "partner_id")),
        ("duplicate_partner_names", _duplicates(wh.partners, "partner_name")),
        ("duplicate_campaign_ids", _duplicates(wh.campaigns, "campaign_id")),
        ("orphan_campaigns", _orphans(wh.campaigns, "partner_id", wh.partners, "partner_id")),
        ("orphan_traffic", _orphans(wh.traffic, "campaign_id", wh.campaigns, "campaign_id")),
        ("orphan_conversions", _orphans(wh.conversions, "campaign_id", wh.campaigns, "campaign_id")),
    ]
    out = None
    for name, df in parts:
        one = df.select(F.lit(name).alias("check"), "n")
        out = one if out is None else out.unionByName(one)
    return out


def dedupe_loads(df: DataFrame, id_col: str) -> DataFrame:
    """Keeps, for each group of rows equal in every column but `id_col`
    (NULL equal to NULL), only the row with the smallest id."""
    content = [c for c in df.columns if c != id_col]
    kept = df.groupBy(*content).agg(F.min(id_col).alias(id_col))
    return kept.select(*df.columns)


def dedupe_traffic_loads(traffic: DataFrame) -> DataFrame:
    """Traffic keeping, per identical content, the row with the smallest traffic_id."""
    return dedupe_loads(
        traffic.select("traffic_id", "campaign_id", "date", "impressions", "clicks", "device_type", "channel"),
        "traffic_id",
    )


def dedupe_conversion_loads(conversions: DataFrame) -> DataFrame:
    """Conversions keeping, per identical content, the row with the smallest conversion_id."""
    return dedupe_loads(
        conversions.select("conversion_id", "campaign_id", "date", "orders", "revenue", "commission_paid", "new_customer_flag"),
        "conversion_id",
    )
