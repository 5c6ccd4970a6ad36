"""Small hand-built inputs for the edge rules: conversion propensity at odd
prices, NULL keys in rollups, division by zero in each KPI rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from clickyield.operators import enrichment as enr
from clickyield.operators import kpis


def test_propensity_edges(spark):
    prices = [(0.0,), (40.0,), (240.0,), (-10.0,), (-20.0,), (None,)]
    df = spark.createDataFrame(prices, "product_price double")
    got = [r.cvr_prob for r in enr.conversion_propensity(df).collect()]
    assert got == [pytest.approx(0.15), pytest.approx(0.05), pytest.approx(0.01), 0.15, 0.01, None]


def _fact(spark, rows):
    return spark.createDataFrame(rows, "partner_name string, vertical string, landing_page_variant string, "
                                       "impressions bigint, clicks bigint, orders bigint, revenue double, commission_paid double")


def test_variant_without_clicks_or_orders_has_null_rate(spark):
    fact = _fact(spark, [("a", "Tech", "A", 10, 0, 0, 0.0, 0.0), ("b", "Tech", "B", 10, 4, 1, 10.0, 2.0)])
    rates = {r.landing_page_variant: r.conversion_rate for r in kpis.variant_performance(fact).collect()}
    assert rates == {"A": None, "B": 0.25}


def test_negative_commission_roi(spark):
    fact = _fact(spark, [("a", "Tech", "A", 10, 5, 1, 10.0, -10.0)])
    assert kpis.overall_kpis(fact).first().roi == 0.0
    assert kpis.partner_performance(fact).first().roi == -2.0


def test_null_keys_are_left_out_of_rollups(spark):
    fact = _fact(spark, [("a", None, "A", 10, 5, 1, 10.0, 1.0), (None, "Tech", None, 10, 5, 1, 10.0, 1.0),
                         ("b", "Home", "B", 10, 5, 1, 10.0, 1.0)])
    assert [r.partner_name for r in kpis.partner_performance(fact).collect()] == ["b"]
    assert {r.landing_page_variant for r in kpis.variant_performance(fact).collect()} == {"A", "B"}
    assert kpis.overall_kpis(fact).first().clicks == 15
    assert kpis.partner_performance(fact).where(F.col("partner_name").isNull()).count() == 0
