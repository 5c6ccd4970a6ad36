"""The nightly refresh: click log -> warehouse -> reporting tables, visible all at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.operators import kpis
from clickyield.operators.fact import fact_rollup
from clickyield.operators.quality import fact_findings, quality_report
from clickyield.plans.ingest import split_click_log, store_warehouse, stored_warehouse
from clickyield.session import checkpoint_root
from clickyield.sources.versions import commit, read_stored, write_whole
from clickyield.sources.warehouse import Warehouse


def reporting_tables(wh: Warehouse) -> dict[str, DataFrame]:
    """The tables that reports and dashboards read, each from the warehouse alone."""
    checkpoint_root(wh.partners.sparkSession)
    rolled = fact_rollup(wh).checkpoint(eager=True)  # read by four of them
    return {
        "partner_performance": kpis.partner_performance(rolled),
        "campaign_performance": kpis.campaign_performance(rolled),
        "variant_performance": kpis.variant_performance(rolled),
        "daily_trend": kpis.daily_trend(rolled),
        "quality_report": quality_report(fact_findings(wh)),
    }


def load_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, n_rows, clicks, orders, revenue): sums of a table's columns of these names, NULL where it has none."""

    def one(name: str, df: DataFrame) -> DataFrame:
        total = lambda c: F.coalesce(F.sum(c), F.lit(0)) if c in df.columns else F.lit(None)
        return df.agg(
            F.count(F.lit(1)).alias("n_rows"), total("clicks").cast("bigint").alias("clicks"),
            total("orders").cast("bigint").alias("orders"), total("revenue").cast("double").alias("revenue"),
        ).select(F.lit(name).alias("table"), "*")

    return reduce(DataFrame.unionByName, (one(n, df) for n, df in tables.items()))


def refresh_reporting_tables(spark: SparkSession, raw_clicks: DataFrame, root: str, seed: int = 42) -> DataFrame:
    """Replaces the warehouse, the quarantine and the reporting tables under `root` in one step; returns their summary.

    A refresh that is stopped changes nothing for readers.
    """
    stored = store_warehouse(*split_click_log(raw_clicks), root, seed)
    reports = reporting_tables(stored_warehouse(spark, root, stored))
    stored |= {name: write_whole(df, root, name) for name, df in reports.items()}
    commit(spark, root, stored)
    return load_summary({name: read_stored(spark, root, t) for name, t in stored.items()})
