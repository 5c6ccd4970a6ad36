"""The warehouse: partners, campaigns, daily traffic and daily conversions.

Two warehouse layouts exist: one written by click ingestion (required columns
only) and a richer one that also tracks tier, campaign vertical and flight
dates, row ids and a new-customer flag.  `type_warehouse` accepts either by
column name, types every column, and holds money as DECIMAL(18,6).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.functions.money import to_money
from clickyield.sources import schemas as S
from clickyield.sources.versions import Version, read_tables, replace_tables

TABLES = ("partners", "campaigns", "traffic", "conversions")


@dataclass
class Warehouse:
    partners: DataFrame
    campaigns: DataFrame
    traffic: DataFrame
    conversions: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLES}


def _typed(df: DataFrame, required: dict, optional: dict) -> DataFrame:
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise ValueError(f"missing required columns {missing}; found {df.columns}")
    cols = []
    for name, dtype in {**required, **optional}.items():
        if name not in present:
            continue
        if dtype == S.MONEY:
            cols.append(to_money(F.col(name)).alias(name))
        else:
            cols.append(F.col(name).cast(dtype).alias(name))
    return df.select(*cols)


def type_partners(df: DataFrame) -> DataFrame:
    """Partners typed, optional tier kept when present."""
    return _typed(df, S.PARTNERS_REQUIRED, S.PARTNERS_OPTIONAL)


def type_campaigns(df: DataFrame) -> DataFrame:
    """Campaigns typed, optional vertical and flight dates kept when present."""
    return _typed(df, S.CAMPAIGNS_REQUIRED, S.CAMPAIGNS_OPTIONAL)


def type_traffic(df: DataFrame) -> DataFrame:
    """Traffic typed, optional traffic_id kept when present."""
    return _typed(df, S.TRAFFIC_REQUIRED, S.TRAFFIC_OPTIONAL)


def type_conversions(df: DataFrame) -> DataFrame:
    """Conversions typed with money as DECIMAL(18,6), optional columns kept."""
    return _typed(df, S.CONVERSIONS_REQUIRED, S.CONVERSIONS_OPTIONAL)


def type_warehouse(wh: Warehouse) -> Warehouse:
    """All four tables typed."""
    return Warehouse(
        partners=type_partners(wh.partners),
        campaigns=type_campaigns(wh.campaigns),
        traffic=type_traffic(wh.traffic),
        conversions=type_conversions(wh.conversions),
    )


def read_raw_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The four tables exactly as stored (no typing), all of one version."""
    return Warehouse(**read_tables(spark, root, TABLES))


def read_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The four tables, typed; either layout is accepted."""
    return type_warehouse(read_raw_warehouse(spark, root))


def write_warehouse(wh: Warehouse, root: str, partition_by_date: bool = False, **more: DataFrame) -> Version:
    """Stores the four tables, and any `more`, as the folder's new version, replacing earlier ones.

    Traffic and conversions are sorted by date within each file, so parquet
    row-group statistics let date filters skip data; partition_by_date=True
    also lays them out in date folders, which pays off once each day holds
    many row groups, and lets merges rewrite only the dates they change.
    """
    dated = ("traffic", "conversions")
    tables = {n: df.sortWithinPartitions("date") if n in dated and not partition_by_date else df for n, df in wh.tables().items()}
    return replace_tables(wh.partners.sparkSession, root, tables | more, dated if partition_by_date else ())


def row_count_summary(spark: SparkSession, counts: dict[str, DataFrame]) -> DataFrame:
    """(table, n_rows) for each named DataFrame, computed on the cluster."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table"), "n_rows")
             for name, df in counts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_warehouse(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Read a warehouse in either layout, type it, store it at target_root in place
    of earlier versions and return the stored row counts per table (read back from storage).

    Nothing is deduplicated or repaired: repeats and orphans are stored too.
    """
    write_warehouse(read_warehouse(spark, source_root), target_root)
    return row_count_summary(spark, read_raw_warehouse(spark, target_root).tables())
