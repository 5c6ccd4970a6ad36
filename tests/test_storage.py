"""Round trips through storage: the warehouse in both layouts and the report."""

import pytest
from pyspark.sql import functions as F

from clickyield.sources.reports import write_report
from clickyield.sources.warehouse import Warehouse, load_warehouse, read_raw_warehouse, read_warehouse, write_warehouse
from support import compare, data_dir


def test_full_layout_round_trip(spark, tmp_path):
    wh = read_warehouse(spark, data_dir("odd"))
    write_warehouse(wh, str(tmp_path / "wh"))
    back = read_raw_warehouse(spark, str(tmp_path / "wh"))
    for name, df in wh.tables().items():
        stored = back.tables()[name]
        assert dict(stored.dtypes) == dict(df.dtypes), name
        assert compare(stored.select(*df.columns), df.toPandas()) == [], name
    assert dict(back.conversions.dtypes)["revenue"] == "decimal(18,6)"


def test_minimal_layout_is_accepted(spark, tmp_path):
    full = read_raw_warehouse(spark, data_dir("sf0.001"))
    minimal = Warehouse(
        full.partners.select("partner_id", "partner_name", "vertical"),
        full.campaigns.select("campaign_id", "partner_id", "campaign_name", "landing_page_variant"),
        full.traffic.select("campaign_id", "date", "device_type", "channel", "impressions", "clicks"),
        full.conversions.select("campaign_id", "date", "orders", "revenue", "commission_paid"),
    )
    for name, df in minimal.tables().items():
        df.write.parquet(str(tmp_path / "src" / f"{name}.parquet"))
    counts = {r.table: r.n_rows for r in load_warehouse(spark, str(tmp_path / "src"), str(tmp_path / "dst")).collect()}
    assert counts == {name: df.count() for name, df in minimal.tables().items()}
    typed = read_warehouse(spark, str(tmp_path / "dst"))
    assert "tier" not in typed.partners.columns and "traffic_id" not in typed.traffic.columns


def test_missing_required_column_is_an_error(spark):
    df = spark.createDataFrame([(1, "a")], "partner_id bigint, partner_name string")
    from clickyield.sources.warehouse import type_partners

    with pytest.raises(ValueError):
        type_partners(df)


def test_report_round_trip(spark, tmp_path):
    lines = spark.createDataFrame([(3, "c"), (1, "# Title"), (2, "")], "line_no int, line string")
    write_report(lines, str(tmp_path / "report"))
    assert [r.value for r in spark.read.text(str(tmp_path / "report")).collect()] == ["# Title", "", "c"]


def test_money_is_held_to_millionths(spark):
    from decimal import Decimal

    from clickyield.functions.money import to_money

    df = spark.createDataFrame([(0.0000004,), (0.0000006,), (-2.5,), (99999.99,)], "x double")
    got = [r.m for r in df.select(to_money(F.col("x")).alias("m")).collect()]
    assert got == [Decimal("0.000000"), Decimal("0.000001"), Decimal("-2.500000"), Decimal("99999.990000")]


def test_date_partitioned_layout_round_trip(spark, tmp_path):
    wh = read_warehouse(spark, data_dir("sf0.001"))
    write_warehouse(wh, str(tmp_path / "wh"), partition_by_date=True)
    back = read_warehouse(spark, str(tmp_path / "wh"))
    for name in ("traffic", "conversions"):
        want = wh.tables()[name]
        got = back.tables()[name].select(*want.columns)
        assert compare(got, want.toPandas()) == [], name
    filtered = back.traffic.where(F.col("date") == "2026-03-01")
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
