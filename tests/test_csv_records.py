"""CSV records that span lines, against Python's csv module, with files cut into small parts."""

import csv
import random

import pytest

from clickyield.sources.click_files import _split_fields, read_click_csv
from clickyield.sources.csv_records import read_csv_records


@pytest.fixture
def small_parts(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200b")
    spark.conf.set("spark.sql.files.openCostInBytes", "1b")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_records_equal_the_csv_module(spark, tmp_path, small_parts):
    rng = random.Random(4)
    fields = ["", "a", "x y", 'say "hi"', "two\nlines", '"\n"\n,', "\n\n", ",", '"', "é—日", "long " * 30, 'in the "middle'] + ["plain"] * 8
    want = {}
    (tmp_path / "in").mkdir()
    for name, end in (("a.csv", "\n"), ("b.csv", "\r\n"), ("c.csv", "\n")):
        rows = [[rng.choice(fields) for _ in range(rng.randint(2, 5))] for _ in range(150)]
        with open(tmp_path / "in" / name, "w", newline="") as f:
            csv.writer(f, lineterminator=end).writerows(rows)
        want[name] = rows
    lines = read_csv_records(spark, str(tmp_path / "in"))
    assert spark.read.text(str(tmp_path / "in")).rdd.getNumPartitions() > 20
    for name, rows in want.items():
        own = lines.where(lines.file_name.endswith(name)).orderBy("line_no")
        got = own.select("line_no", _split_fields(own.line).alias("fields")).collect()
        assert [r.fields for r in got] == rows
        starts = [1]
        for row in rows[:-1]:
            starts.append(starts[-1] + 1 + sum(f.count("\n") for f in row))
        assert [r.line_no for r in got] == starts


def test_quotes_inside_a_field_open_nothing(spark, tmp_path):
    (tmp_path / "a.csv").write_text('5" screen,b\n"x"y,"1\n2"\nlast,"open\nto the end\n')
    got = [r.line for r in read_csv_records(spark, str(tmp_path)).orderBy("line_no").collect()]
    assert got == ['5" screen,b', '"x"y,"1\n2"', 'last,"open\nto the end']


def test_clicks_with_line_breaks_are_read(spark, tmp_path):
    # Made-up export for the test.
    (tmp_path / "a.csv").write_text('click_id,utm_source,utm_campaign\n1,alpha,"spring\nsale"\n2,beta,x\n')
    assert {(r.click_id, r.utm_campaign) for r in read_click_csv(spark, str(tmp_path)).collect()} == {(1, "spring\nsale"), (2, "x")}
