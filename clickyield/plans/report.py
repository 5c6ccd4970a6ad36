"""The stakeholder report, the analytics console summary, and the display
tables they are made of.  All figures are computed on Spark; the result is a
small DataFrame of (line_no, line) or (metric, value) rows."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickyield.functions.formatting import currency, fixed, integer_text, percent
from clickyield.operators.fact import fact_row_count
from clickyield.operators.insights import (
    low_conversion_partners,
    partner_leaderboard,
    scale_up_recommendations,
    segment_summary,
    top_partners_by_roi,
    zero_conversion_campaigns,
)
from clickyield.operators.kpis import overall_kpis
from clickyield.operators.quality import quality_report


def executive_summary(fact: DataFrame) -> DataFrame:
    """(metric, value): total revenue, commission, orders, AOV and ROI as display text."""
    k = overall_kpis(fact)
    pairs = F.array(
        F.struct(F.lit("total_revenue").alias("metric"), currency(F.col("revenue")).alias("value")),
        F.struct(F.lit("total_commission_paid").alias("metric"), currency(F.col("commission_paid")).alias("value")),
        F.struct(F.lit("total_orders").alias("metric"), integer_text(F.col("orders")).alias("value")),
        F.struct(F.lit("aov").alias("metric"), currency(F.col("aov")).alias("value")),
        F.struct(F.lit("roi").alias("metric"), percent(F.col("roi"), 1).alias("value")),
    )
    return k.select(F.inline(pairs))


def partner_scorecard(perf: DataFrame) -> DataFrame:
    """Partner performance as display text: currency, percentages, 2-decimal ROI."""
    return perf.select(
        "partner_name",
        "vertical",
        "impressions",
        "clicks",
        "orders",
        currency(F.col("revenue")).alias("revenue"),
        currency(F.col("commission_paid")).alias("commission_paid"),
        percent(F.col("ctr")).alias("ctr"),
        percent(F.col("conversion_rate")).alias("conversion_rate"),
        currency(F.col("epc"), separators=False).alias("epc"),
        currency(F.col("aov"), separators=False).alias("aov"),
        fixed(F.col("roi")).alias("roi"),
    )


def _texts(spark: SparkSession, texts: dict[int, str]) -> DataFrame:
    return spark.createDataFrame(list(texts.items()), "line_no int, line string")


def _listed(df: DataFrame, base: int, text: F.Column, order: list[F.Column], most: int) -> DataFrame:
    """The first `most` rows of df as text, on the lines after `base`."""
    place = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(most).select((F.lit(base) + place).cast("int").alias("line_no"), text.alias("line"))


def _counted(df: DataFrame, line_no: int, text: str) -> DataFrame:
    return df.agg(F.concat(F.count(F.lit(1)).cast("string"), F.lit(text)).alias("line")).select(F.lit(line_no).alias("line_no"), "line")


def stakeholder_report(spark: SparkSession, fact: DataFrame, perf: DataFrame, generated_at: datetime) -> DataFrame:
    """(line_no, line): partner results in Markdown, from the ranking down to what needs attention.

    Every section is computed: the five partners with the most revenue, the two
    worth a larger budget, those that cost more than they return, busy partners
    that convert badly, and campaigns whose clicks never became orders.  Line
    numbers rise by section and may leave gaps.
    """
    by_name = [F.col("partner_name"), F.col("vertical")]
    totals = overall_kpis(fact).select(
        F.lit(3).alias("line_no"),
        F.concat(
            currency(F.col("revenue")), F.lit(" in sales over "), integer_text(F.col("orders")), F.lit(" orders, for "),
            currency(F.col("commission_paid")), F.lit(" in commission (return "), percent(F.col("roi"), 1), F.lit(")"),
        ).alias("line"),
    )
    ranking = partner_leaderboard(perf)
    ranked = _listed(
        ranking, 12,
        F.concat_ws(" | ", F.concat(F.lit("| "), F.col("rank").cast("string")), "partner_name", currency(F.col("revenue"), separators=False),
                    currency(F.col("epc"), separators=False), F.concat(fixed(F.col("roi")), F.lit(" |"))),
        [F.col("rank")], 5,
    )
    grow = _listed(scale_up_recommendations(perf), 20, F.concat(F.lit("- "), F.col("partner_name")), [F.col("rank")], 2)
    losing = segment_summary(perf).where("segment = 'underperformers'").select(
        F.lit(31).alias("line_no"),
        F.concat(F.col("n_partners").cast("string"), F.lit(" partners"), F.when(F.col("names") != "", F.concat(F.lit(", first by name: "), "names")).otherwise("")).alias("line"),
    )
    busy = low_conversion_partners(perf)
    idle = zero_conversion_campaigns(fact)
    parts = [
        _texts(spark, {
            1: "# Partner results", 2: f"Computed {generated_at:%Y-%m-%d %H:%M:%S}",
            10: "## Most revenue", 11: "| # | Partner | Revenue | Per click | ROI |", 12: "| - | - | - | - | - |",
            20: "## Room for a larger budget", 30: "## ROI below 1.0", 40: "## Many clicks, few orders", 50: "## Clicks without any order",
        }),
        totals, ranked, grow, losing,
        _counted(busy, 41, " partners"),
        _listed(busy, 41, F.concat(F.lit("- "), F.col("partner_name"), F.lit(": "), percent(F.col("conversion_rate"))), [F.col("clicks").desc(), *by_name], 5),
        _counted(idle, 51, " campaigns"),
        _listed(idle, 51, F.concat(F.lit("- "), F.col("campaign_name"), F.lit(" ("), F.col("partner_name"), F.lit("): "), F.col("clicks").cast("string")),
                [F.col("clicks").desc(), F.col("campaign_id")], 5),
    ]
    return reduce(DataFrame.unionByName, parts)


def console_summary(fact: DataFrame, findings: DataFrame, perf: DataFrame) -> DataFrame:
    """(line_no, line): fact row count, the checks that fired, overall KPIs to
    four decimals and the top three partners by ROI."""
    count = fact.agg(fact_row_count(fact).alias("n")).select(
        F.lit(1).alias("line_no"), F.concat(F.lit("fact rows: "), F.col("n").cast("string")).alias("line")
    )
    checks = quality_report(findings).select((F.lit(10) + F.col("check_order")).cast("int").alias("line_no"), F.col("message").alias("line"))
    names = ["ctr", "conversion_rate", "epc", "aov", "roi"]
    figures = overall_kpis(fact).select(F.inline(F.array(*[
        F.struct(F.lit(20 + i).alias("line_no"), F.concat(F.lit(f"{name}: "), fixed(F.col(name), 4)).alias("line"))
        for i, name in enumerate(names)
    ])))
    best = _listed(top_partners_by_roi(perf, 3), 30, F.concat_ws(" ", F.lit("best ROI:"), "partner_name", fixed(F.col("roi"), 4)), [F.col("rank")], 3)
    return reduce(DataFrame.unionByName, [count, checks, figures, best])
