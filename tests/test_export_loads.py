"""Loading CSV exports once: counts per file against a plain computation, reruns and later files."""

import re

import pytest
from pyspark.sql import functions as F

from clickyield.plans import exports, jobs
from clickyield.sources.versions import read_tables
from support import data_dir

LINES = "file_name string, line_no bigint, line string"
HEADER = "click_id,timestamp,utm_source"
# Made-up exports for the test, broken lines included.
FILES = {
    "b.csv": [HEADER, "1,2026-01-01 10:00:00,x", "2,2026-01-01 10:00:00,y", " \t", "NA,2026-01-01 10:00:00,y", "7.5,,y"],
    "a.csv": ["utm_source,extra,click_id,timestamp", 'z,"1,5",2,', "z,,3,2026-02-30 10:00:00", "z,,3,NA", "z,,3,", "z,4", "", 'z,"open,5,'],
    "empty.csv": [HEADER],
}
WANT = {("a.csv", 7, 2, 1, 1, 2, 1), ("b.csv", 5, 1, 1, 0, 2, 1), ("empty.csv", 0, 0, 0, 0, 0, 0)}


def as_table(spark, files):
    return spark.createDataFrame([(f, i, line) for f, lines in files.items() for i, line in enumerate(lines, 1)], LINES)


def test_every_line_counts_once_and_reruns_load_nothing(spark, tmp_path):
    target, lines = str(tmp_path), as_table(spark, FILES)
    assert {tuple(r) for r in exports.load_exports(spark, lines, target).collect()} == WANT
    assert {tuple(r) for r in exports.load_exports(spark, lines.orderBy(F.desc("line")), target).collect()} == WANT
    tables = read_tables(spark, target)
    assert sorted((r.click_id, r.file_name) for r in tables["clicks"].collect()) == [(1, "b.csv"), (2, "a.csv"), (3, "a.csv")]
    assert {(r.file_name, r.line_no, r.reason) for r in tables["rejected_lines"].collect()} == {
        ("a.csv", 3, "malformed_timestamp"), ("a.csv", 6, "unreadable_line"), ("a.csv", 8, "unreadable_line"),
        ("b.csv", 5, "unreadable_line"), ("b.csv", 6, "unreadable_line"),
    }
    later = {"0.csv": [HEADER, "2,2026-01-01 10:00:00,x", "9,2026-01-01 10:00:00,x"]}
    got = exports.load_exports(spark, as_table(spark, FILES | later), target).collect()
    assert {tuple(r) for r in got} == WANT | {("0.csv", 2, 1, 1, 0, 0, 0)}
    assert read_tables(spark, target)["clicks"].count() == 4


def test_a_stopped_load_is_repeated_whole(spark, tmp_path, monkeypatch):
    def fail(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(exports, "commit", fail)
        with pytest.raises(KeyboardInterrupt):
            exports.load_exports(spark, as_table(spark, FILES), str(tmp_path))
    assert {tuple(r) for r in exports.load_exports(spark, as_table(spark, FILES), str(tmp_path)).collect()} == WANT


def test_csv_files_load_like_their_lines(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, lines in FILES.items():
        if name != "a.csv":  # its open quote would go on over the next lines
            (tmp_path / "in" / name).write_text("\n".join(lines) + "\n")
    got = jobs.load_csv_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    assert {(r.file_name.rsplit("/", 1)[1], *r[1:]) for r in got} == {("b.csv", 5, 2, 0, 0, 2, 1), ("empty.csv", 0, 0, 0, 0, 0, 0)}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_counts_add_up_over_the_tables(spark, folder):
    lines = spark.read.parquet(f"{data_dir(folder)}/click_files.parquet").collect()
    got = {r.file_name: r for r in jobs.load_export_files(spark, data_dir(folder)).collect()}
    assert set(got) == {r.file_name for r in lines}
    for name, r in got.items():
        own = [x.line for x in lines if x.file_name == name and x.line_no > 1]
        assert r.n_lines == len(own) == r.loaded + r.repeated + r.malformed + r.unreadable + r.blank
        assert r.blank == sum(bool(re.fullmatch(r"[ \t]*", x)) for x in own)


def test_feeds_combine_with_records_over_several_lines(spark, tmp_path):
    from clickyield.sources.schemas import CLICK_LOG

    log = lambda i, source, time="2026-02-01 00:00:00": (i, "u", "s", time, None, "p", 1.0, "Mobile", source, "cpc", "c", None)
    clicks = spark.createDataFrame([log(1, "x"), log(1, "x"), log(2, None), log(3, "x", "soon")], CLICK_LOG)
    # Made-up exports: a record over two lines, one that the log has too, one whose quote stays open.
    files = {
        "a.csv": [HEADER, '4,2026-01-05 00:00:00,"x', 'y"', "1,2026-01-01 00:00:00,z", "", "3,2026-03-01 00:00:00,x", '5,,"open', "6,,x"],
    }
    for name in ("later.csv", "a2.csv"):  # copies change nothing
        got = exports.combine_feeds(spark, clicks, as_table(spark, files | {name: files["a.csv"]}), str(tmp_path)).collect()
        found = {r.utm_source: (r.tracked_clicks, r.exported_clicks, str(r.first_date), str(r.last_date)) for r in got}
        assert found == {
            "x": (1, 1, "2026-02-01", "2026-03-01"), None: (1, 0, "2026-02-01", "2026-02-01"), "x\ny": (0, 1, "2026-01-05", "2026-01-05"),
        }
    assert read_tables(spark, str(tmp_path))["rejected"].count() == 3
