"""Versions of a folder: loads replace tables all at once, and a stopped one changes nothing."""

import pytest
from pyspark.sql import functions as F

from clickyield.operators.kpis import partner_performance
from clickyield.plans import jobs, refresh
from clickyield.sources import versions as v
from support import compare, data_dir

TABLES = {"partners", "campaigns", "traffic", "conversions", "quarantine"}
REPORTS = {"partner_performance", "campaign_performance", "variant_performance", "daily_trend", "quality_report"}


def rows(spark, root):
    return {name: sorted(map(repr, df.collect())) for name, df in v.read_tables(spark, root).items()}


def test_second_load_replaces_the_first_for_every_reader(spark, tmp_path):
    root = str(tmp_path)
    jobs.ingest_click_log(spark, data_dir("sf0.001"), root)
    before = jobs.partner_performance(spark, root)
    first = before.count()
    jobs.ingest_click_log(spark, data_dir("sf0.01"), root)
    fresh = jobs.click_log_partner_performance(spark, data_dir("sf0.01"), str(tmp_path / "other"))
    assert compare(jobs.partner_performance(spark, root), fresh.toPandas()) == []
    assert before.count() == first  # whoever reads an old version can finish
    assert len(v.unused_folders(spark, root, 2)) == 5 and v.unused_folders(spark, root, 1) == []


def test_of_two_loads_that_add_one_fails(spark, tmp_path):
    root, some = str(tmp_path), spark.range(3)
    base = v.replace_tables(spark, root, {"a": some, "b": some})
    stored = v.write_whole(some.limit(1), root, "a")
    v.commit(spark, root, {"a": stored}, base)
    with pytest.raises(RuntimeError, match="another load"):
        v.commit(spark, root, {"b": stored}, base)
    assert {n: len(r) for n, r in rows(spark, root).items()} == {"a": 1, "b": 3}
    v.commit(spark, root, {"b": stored})
    assert {n: len(r) for n, r in rows(spark, root).items()} == {"b": 1}


def test_dates_are_pruned_and_empty_tables_keep_their_columns(spark, tmp_path):
    root = str(tmp_path)
    dated = spark.sql("select id, date_add(date'2026-01-01', int(id % 3)) date from range(9) union all select 9, null")
    v.replace_tables(spark, root, {"t": dated, "none": dated.limit(0)}, ("t", "none"))
    tables = v.read_tables(spark, root)
    assert compare(tables["t"], dated.toPandas()) == []
    assert tables["none"].schema == dated.schema and tables["none"].count() == 0
    day = tables["t"].where(F.col("date") == "2026-01-02")
    assert day.count() == 3 and len(day.inputFiles()) >= 3
    assert "PartitionFilters: [isnotnull(date" in day._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("stop", ["commit", "write_by_date"])
def test_a_stopped_merge_changes_nothing_and_can_be_repeated(spark, tmp_path, monkeypatch, stop):
    from clickyield.plans import incremental

    root, data = str(tmp_path), data_dir("sf0.001")
    jobs.load_warehouse(spark, data, root)
    before = rows(spark, root)

    def fail(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(incremental, stop, fail)
        with pytest.raises(KeyboardInterrupt):
            jobs.merge_ingested_traffic(spark, data, root, "june")
    assert rows(spark, root) == before
    jobs.merge_ingested_traffic(spark, data, root, "june")
    merged = rows(spark, root)
    assert merged != before
    assert all(r.added_rows == 0 for r in jobs.merge_ingested_traffic(spark, data, root, "june").collect())
    assert rows(spark, root) == merged


def test_batches_can_be_merged_into_an_ingested_warehouse(spark, tmp_path):
    root, data = str(tmp_path), data_dir("sf0.001")
    jobs.ingest_click_log(spark, data, root)
    clicks = lambda: jobs.partner_performance(spark, root).agg(F.sum("clicks")).first()[0]
    once = clicks()
    jobs.merge_ingested_traffic(spark, data, root, "the same clicks again")
    assert clicks() == 2 * once


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_refresh_reconciles_and_replaces(spark, tmp_path, folder):
    root = str(tmp_path)
    got = {r.table: r for r in jobs.refresh_reporting_tables(spark, data_dir(folder), root).collect()}
    assert set(got) == TABLES | REPORTS
    performance = [got[f"{n}_performance"] for n in ("partner", "campaign", "variant")]
    assert {r.clicks for r in performance} == {got["traffic"].clicks} and len({r.orders for r in performance}) == 1
    assert all(r.revenue == pytest.approx(got["daily_trend"].revenue) for r in performance)
    assert got["partners"].clicks is None and got["conversions"].orders is not None
    stored = v.read_tables(spark, root)
    assert {n: df.count() for n, df in stored.items()} == {n: r.n_rows for n, r in got.items()}
    assert compare(jobs.partner_performance(spark, root), stored["partner_performance"].toPandas()) == []
    again = {r.table: r for r in jobs.refresh_reporting_tables(spark, data_dir(folder), root).collect()}
    assert {n: r.n_rows for n, r in again.items()} == {n: r.n_rows for n, r in got.items()}


def test_refresh_of_an_empty_log_and_one_that_is_stopped(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    log = spark.read.parquet(f"{data_dir('sf0.001')}/click_log.parquet")
    got = {r.table: r for r in refresh.refresh_reporting_tables(spark, log.limit(0), root).collect()}
    assert len(got) == 10 and (got["traffic"].clicks, got["daily_trend"].revenue, got["partners"].clicks) == (0, 0.0, None)
    before = rows(spark, root)
    monkeypatch.setattr(refresh.kpis, "daily_trend", lambda rolled: partner_performance(rolled).select(F.raise_error(F.lit("stopped"))))
    with pytest.raises(Exception, match="stopped"):
        refresh.refresh_reporting_tables(spark, log, root)
    assert rows(spark, root) == before
