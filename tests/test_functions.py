"""Column expressions: keyed draws, division rules, clipping, time parsing,
missing tokens and display formatting."""

import math

from pyspark.sql import functions as F

from clickyield.functions import clip, click_time, filled_div, guarded_div, keyed_uniform, missing_to_null, raw_div
from clickyield.functions.draws import pick_label
from clickyield.functions.formatting import currency, fixed, percent

INF = float("inf")


def test_keyed_draw_matches_published_value(spark):
    row = spark.range(1).select(keyed_uniform("convert", F.lit(7)).alias("u")).first()
    assert row.u == 0.29240421122209215


def test_keyed_draw_writes_null_keys_as_marker(spark):
    df = spark.createDataFrame([(None,)], "k string")
    u = df.select(keyed_uniform("vertical", "k").alias("u")).first().u
    v = df.select(keyed_uniform("vertical", F.lit("\\N")).alias("u")).first().u
    assert u == v and 0 <= u < 1


def test_pick_label_covers_range(spark):
    df = spark.createDataFrame([(0.0,), (0.1999,), (0.2,), (0.9999,)], "u double")
    got = [r.l for r in df.select(pick_label(F.col("u"), ["a", "b", "c", "d", "e"]).alias("l")).collect()]
    assert got == ["a", "a", "b", "e"]


def test_division_rules(spark):
    rows = [(1.0, 0.0), (-1.0, 0.0), (0.0, 0.0), (6.0, 3.0), (-10.0, -5.0), (None, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    out = df.select(
        guarded_div(F.col("a"), F.col("b")).alias("g"),
        filled_div(F.col("a"), F.col("b")).alias("f"),
        raw_div(F.col("a"), F.col("b")).alias("r"),
    ).collect()
    assert [r.g for r in out[:5]] == [0.0, 0.0, 0.0, 2.0, 0.0]
    assert [r.f for r in out[:5]] == [INF, -INF, 0.0, 2.0, 2.0]
    assert [r.r for r in out[:5]] == [INF, -INF, None, 2.0, 2.0]
    assert out[5].r is None


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(None,), (0.5,), (-1.0,), (INF,)], "x double")
    got = [r.c for r in df.select(clip(F.col("x"), 0.01, 0.15).alias("c")).collect()]
    assert got == [None, 0.15, 0.01, 0.15]


def test_click_time_accepts_only_real_instants(spark):
    cases = {
        "2026-01-01 00:56:13": "2026-01-01 00:56:13",
        "2026-01-01T07:38:38.193856": "2026-01-01 07:38:38.193856",
        "2026-03-08 02:30:00": "2026-03-08 02:30:00",  # a DST gap in many zones: never shifted
        "2026-02-30 10:00:00": None,
        "0000-00-00 00:00:00": None,
        "06/31/2026 12:00": None,
        "1767225600": None,
        "not-a-date": None,
        "2026-01-01 24:00:00": None,
        "2026-01-01 10:00:60": None,
        "2026-01-01 10:00:00.1234567": None,
        "2026-01-01 10:00": None,
        "NA": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "ts string")
    got = {r.ts: (str(r.t) if r.t else None) for r in df.select("ts", click_time("ts").alias("t")).collect()}
    for text, want in cases.items():
        if want is None:
            assert got[text] is None, text
        else:
            assert got[text].replace("T", " ").startswith(want[:19]), text


def test_missing_tokens_are_exact(spark):
    values = ["", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "<NA>", "#N/A", "na", " NA", "Mobile"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.m for r in df.select(missing_to_null("v").alias("m")).collect()]
    assert got == [None] * 11 + ["na", " NA", "Mobile"]


def test_formatting_rounds_the_double(spark):
    df = spark.createDataFrame([(12.995, 1234567.125, 0.0512, -12.0, INF)], "a double, b double, c double, d double, e double")
    r = df.select(
        currency(F.col("a"), separators=False).alias("a"),
        currency(F.col("b")).alias("b"),
        percent(F.col("c")).alias("c"),
        currency(F.col("d")).alias("d"),
        fixed(F.col("e")).alias("e"),
        currency(F.col("e")).alias("e2"),
        percent(F.col("e")).alias("e3"),
    ).first()
    assert r.a == "$12.99"  # 12.995 is stored just below the tie
    assert r.b == "$1,234,567.12"  # exact tie rounds to even
    assert r.c == "5.12%"
    assert r.d == "$-12.00"
    assert (r.e, r.e2, r.e3) == ("inf", "$inf", "inf%")
    assert not math.isnan(0.0)
