"""Reading CSV export files whose columns come in different orders."""

from clickyield.sources.click_files import read_click_csv


def test_each_file_binds_by_its_own_header(spark, tmp_path):
    # Made-up export files for the test.
    (tmp_path / "a.csv").write_text(
        "click_id,timestamp,utm_source,utm_campaign,device_type,utm_medium,product_price,coupon_code\n"
        '1,2026-01-01 10:00:00,alpha,"spring, sale",Mobile,cpc,10.5,"say ""hi"""\n'
        "2,2026-01-01 11:00:00,beta,summer,NA,email,,\n"
        "\n"
        "3,2026-01-01 12:00:00,alpha\n"
    )
    (tmp_path / "b.csv").write_text(
        "utm_medium,product_price,click_id,utm_source,timestamp,device_type,utm_campaign,country\n"
        "social,20,6,gamma,2026-01-02 09:00:00,Tablet,fall,NA\n"
    )
    rows = {r.click_id: r for r in read_click_csv(spark, str(tmp_path)).collect()}
    assert set(rows) == {1, 2, 6}
    assert (rows[1].utm_campaign, rows[1].product_price, rows[1].device_type) == ("spring, sale", 10.5, "Mobile")
    assert (rows[2].device_type, rows[2].product_price) == (None, None)
    assert (rows[6].utm_source, rows[6].utm_medium, rows[6].timestamp, rows[6].product_price) == (
        "gamma", "social", "2026-01-02 09:00:00", 20.0)
    assert rows[6].file_name.endswith("b.csv")


def test_ingest_csv_files(spark, tmp_path):
    from clickyield.plans.ingest import ingest_click_csv

    # Made-up export file for the test; click 1 is exported twice with different prices, click 4 names a campaign
    # over two lines, and the last line is short.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(
        "click_id,timestamp,utm_source,utm_campaign,device_type,utm_medium,product_price\n"
        "1,2026-01-01 10:00:00,alpha,spring,Mobile,cpc,10.5\n"
        "1,2026-01-01 10:00:00,alpha,spring,Mobile,cpc,11.5\n"
        "2,2026-02-30 11:00:00,beta,summer,Desktop,email,3\n"
        "3,2026-01-01 12:00:00,beta,summer,Desktop,email,4\n"
        '4,2026-01-01 12:00:00,beta,"summer\nsale",Desktop,email,4\n'
        "5,2026-01-01 12:00:00,beta\n"
    )
    result = ingest_click_csv(spark, str(tmp_path / "in"), str(tmp_path / "wh"))
    counts = {r.table: r.n_rows for r in result.summary.collect()}
    assert counts == {"partners": 2, "campaigns": 3, "traffic": 3, "conversions": 3, "quarantine": 2}
    assert result.warehouse.traffic.agg({"clicks": "sum"}).first()[0] == 3
