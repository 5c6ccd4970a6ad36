"""The revenue outlier rule on small hand-built facts."""

import pytest

from clickyield.operators import quality as qa
from clickyield.operators.fact import build_fact, filter_fact
from clickyield.sources.warehouse import read_warehouse
from support import data_dir


def _fact(spark, revenues):
    rows = [(i, 10, 100, float(r), 0.0) for i, r in enumerate(revenues)]
    return spark.createDataFrame(rows, "campaign_id bigint, clicks bigint, impressions bigint, revenue double, commission_paid double")


@pytest.mark.parametrize(
    "revenues, expected",
    [
        ([10] * 10 + [1000], 1),  # z = 3.015
        ([10] * 9 + [1000], 0),  # z = 2.846
        ([5.0], 0),  # one row: no deviation
        ([7.0] * 20, 0),  # constant revenue
        ([0.0, -5.0] * 5 + [10] * 10 + [1000], 1),  # non-positive rows are ignored
    ],
)
def test_outliers(spark, revenues, expected):
    assert qa.check_revenue_outliers(_fact(spark, revenues)).first().n == expected


def test_clean_fact_passes(spark):
    fact = _fact(spark, [10] * 9 + [1000])
    assert qa.check_revenue_outliers(fact).first().n == 0
    assert qa.check_negative_money(fact).first().n == 0
    assert qa.check_clicks_exceed_impressions(fact).first().n == 0


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_findings_count_like_the_repeated_rows(spark, folder):
    wh = read_warehouse(spark, data_dir(folder))
    findings, rows = qa.fact_findings(wh), build_fact(wh)
    assert qa.quality_counts(findings).first() == qa.quality_counts(rows).first()
    some = lambda df: filter_fact(df, "2026-02-01", "2026-03-15", ["Tech", "Home"])
    assert qa.quality_counts(some(findings)).first() == qa.quality_counts(some(rows)).first()
