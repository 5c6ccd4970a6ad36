"""Parsing raw CSV export lines bound by each file's header."""

from clickyield.plans.ingest import split_export_clicks
from clickyield.sources.click_files import read_click_exports

# Made-up export files for the test: two files with different column order,
# an extra column, quoted fields, missing tokens and broken lines.
LINES = [
    ("a.csv", 1, "click_id,timestamp,utm_source,utm_campaign,device_type,utm_medium,product_price,country"),
    ("a.csv", 2, '1,2026-01-01 10:00:00,alpha,"spring, sale",Mobile,cpc,10.5,US'),
    ("a.csv", 3, '2,2026-01-01T11:00:00.25,"say ""hi""",summer,NA,email,,NA'),
    ("a.csv", 4, ""),
    ("a.csv", 5, "3,2026-01-01 12:00:00,alpha,spring"),
    ("a.csv", 6, '4,2026-02-30 10:00:00,beta,x,Desktop,cpc,5,US'),
    ("a.csv", 7, '"5,2026-01-01 10:00:00,alpha,x,Desktop,cpc,5,US'),
    ("b.csv", 1, "utm_medium,product_price,click_id,utm_source,timestamp,device_type,utm_campaign"),
    ("b.csv", 2, "social,20,6,gamma,2026-01-02 09:00:00,Tablet,fall"),
    ("b.csv", 3, "cpc,10.5,1,alpha,2026-01-01 10:00:00,Mobile,\"spring, sale\""),
]


def _files(spark):
    return spark.createDataFrame(LINES, "file_name string, line_no bigint, line string")


def test_fields_bind_by_header(spark):
    rows = {(r.file_name, r.line_no): r for r in read_click_exports(_files(spark)).collect()}
    assert set(rows) == {("a.csv", 2), ("a.csv", 3), ("a.csv", 6), ("b.csv", 2), ("b.csv", 3)}
    r = rows[("a.csv", 2)]
    assert (r.click_id, r.utm_campaign, r.product_price, r.device_type) == (1, "spring, sale", 10.5, "Mobile")
    r = rows[("a.csv", 3)]
    assert (r.utm_source, r.device_type, r.product_price) == ('say "hi"', None, None)
    r = rows[("b.csv", 2)]
    assert (r.click_id, r.utm_source, r.utm_medium, r.timestamp, r.product_price) == (6, "gamma", "social", "2026-01-02 09:00:00", 20.0)


def test_quarantine_and_dedupe(spark):
    clean, quarantine = split_export_clicks(_files(spark))
    reasons = sorted((r.file_name, r.line_no, r.reason) for r in quarantine.collect())
    assert reasons == [("a.csv", 5, "unreadable_line"), ("a.csv", 6, "malformed_timestamp"), ("a.csv", 7, "unreadable_line")]
    ids = sorted(r.click_id for r in clean.collect())
    assert ids == [1, 2, 6]


def test_empty_first_field_and_long_quoted_field(spark):
    long = "x" * 100_000
    lines = ["user_id,click_id,utm_source,utm_campaign", ",7,alpha,spring", f'"{long}",8,"a,""b""",', '"broken,9,a,b', ",,,"]
    rows = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string")
    got = {r.line_no: r for r in read_click_exports(rows).collect()}
    assert sorted(got) == [2, 3, 5]
    assert (got[2].user_id, got[2].click_id, got[2].utm_source) == (None, 7, "alpha")
    assert (got[3].user_id, got[3].utm_source, got[3].utm_campaign) == (long, 'a,"b"', None)
