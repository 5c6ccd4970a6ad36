"""Properties that hold whatever the data: independence from partitioning,
conservation of clicks and money, and the rollup equalling the row-level fact."""

import pytest
from pyspark.sql import functions as F

from clickyield.operators import clicks as clk
from clickyield.operators import dimensions as dims
from clickyield.operators import fact as fct
from clickyield.operators import kpis
from clickyield.sources.tables import read_click_log
from clickyield.sources.warehouse import read_warehouse
from support import compare, data_dir


@pytest.fixture(scope="module")
def raw(spark):
    return read_click_log(spark, data_dir("odd"))


def test_dimensions_do_not_depend_on_partitioning(spark, raw):
    a = dims.build_campaigns(clk.clean_clicks(raw))
    b = dims.build_campaigns(clk.clean_clicks(raw.repartition(13, "utm_source").sortWithinPartitions(F.rand(7))))
    assert compare(a, b.toPandas()) == []


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_rollup_equals_row_level_fact(spark, folder):
    wh = read_warehouse(spark, data_dir(folder))
    rows, rolled = fct.build_fact(wh), fct.fact_rollup(wh)
    for op in (kpis.partner_performance, kpis.campaign_performance, kpis.variant_performance, kpis.daily_trend, kpis.overall_kpis):
        assert compare(op(rolled), op(rows).toPandas()) == [], op.__name__
    assert rolled.agg(F.sum("fact_rows")).first()[0] == rows.count()


def test_click_share_conserves_matched_money(spark):
    wh = read_warehouse(spark, data_dir("sf0.01"))  # ids unique here, so joins do not multiply
    shared = fct.build_fact_click_share(wh)
    matched = wh.conversions.join(wh.traffic.select("campaign_id", "date").distinct(), ["campaign_id", "date"]).join(
        wh.campaigns.join(wh.partners, "partner_id").select("campaign_id").distinct(), "campaign_id"
    )
    got = shared.agg(F.sum("revenue"), F.sum("orders")).first()
    want = matched.agg(F.sum("revenue").cast("double"), F.sum("orders").cast("double")).first()
    assert got[0] == pytest.approx(want[0], rel=1e-9) and got[1] == pytest.approx(want[1], rel=1e-9)
