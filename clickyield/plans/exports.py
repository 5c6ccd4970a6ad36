"""Loads CSV click exports into one stored click table, each file and each click once.

The target folder holds three tables, always changed together: `clicks`, the loaded
clicks; `rejected_lines`, the unreadable and malformed lines with their place and
reason; and `loaded_files`, a row of counts for every file.  A file in `loaded_files` is never read
again, so a load that is repeated or resumed adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.operators.clicks import QUARANTINE_REASON, split_clicks, with_click_time
from clickyield.session import new_work_dir
from clickyield.sources.click_files import EXPORT_COLUMNS, bind_export_columns, split_export_lines
from clickyield.sources.csv_records import join_record_lines
from clickyield.sources.versions import Version, add_rows, commit, current_version, read_stored, replace_tables

COUNTS = ["loaded", "repeated", "malformed", "unreadable", "blank"]
_CLICK = [*EXPORT_COLUMNS, "event_time", "date"]


def _judged_lines(lines: DataFrame) -> DataFrame:
    """Every line but the headers with its typed columns and an outcome; 'read' is open until ids are compared."""
    blank = F.col("line").rlike(r"\A[ \t]*\z")
    rows = with_click_time(bind_export_columns(split_export_lines(lines.where(~blank | (F.col("line_no") == 1)))))
    outcome = (
        F.when((F.col("status") != "ok") | F.col("click_id").isNull(), "unreadable").when(F.col("malformed"), "malformed").otherwise("read")
    )
    judged = rows.select("file_name", "line_no", "line", *_CLICK, outcome.alias("outcome"))
    empty = lines.where(blank & (F.col("line_no") > 1)).select("file_name", "line_no", "line", F.lit("blank").alias("outcome"))
    return judged.unionByName(empty, allowMissingColumns=True)


def load_exports(spark: SparkSession, lines: DataFrame, target: str) -> DataFrame:
    """Loads the files among `lines` (file_name, line_no, line) that `target` doesn't have yet.

    Line 1 of a file is its header.  Every other line counts once, as the first of
    these that fits: blank; unreadable (another number of fields than the header, or
    no integer click_id); malformed (an invalid timestamp); repeated (its click was
    loaded before, from an earlier load, file or line); loaded.  Returns
    (file_name, n_lines, and the five counts) for every file among the lines.
    """
    base = current_version(spark, target) or Version()
    known = {name: read_stored(spark, target, t) for name, t in base.tables.items()}
    names = lines.select("file_name").distinct()
    new = names.join(known["loaded_files"], "file_name", "left_anti") if known else names
    # Parsed once and read by every step below.
    work = new_work_dir(spark, "judged-lines")
    _judged_lines(lines.join(new, "file_name", "left_semi")).write.partitionBy("outcome").parquet(work)
    judged = spark.read.schema(_judged_lines(lines).schema).parquet(work)

    read = judged.where(F.col("outcome") == "read")
    rest = F.struct("file_name", "line_no", *(c for c in _CLICK if c != "click_id"))
    first = read.groupBy("click_id").agg(F.min(rest).alias("first")).select("click_id", "first.*")
    if known:
        first = first.join(known["clicks"].select("click_id"), "click_id", "left_anti")
    clicks = add_rows(first, target, "clicks", base)
    rejected = judged.where(F.col("outcome").isin("unreadable", "malformed")).select(
        "file_name", "line_no", "line", F.when(F.col("outcome") == "malformed", QUARANTINE_REASON).otherwise("unreadable_line").alias("reason")
    )

    loaded = read_stored(spark, target, clicks.only_new).groupBy("file_name").agg(F.count(F.lit(1)).alias("loaded"))
    by_outcome = judged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *(F.count_if(F.col("outcome") == o).alias(o) for o in ("read", "malformed", "unreadable", "blank")),
    )
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint")
    files = new.join(by_outcome, "file_name", "left").join(loaded, "file_name", "left").select(
        "file_name", count("n_lines").alias("n_lines"), count("loaded").alias("loaded"), (count("read") - count("loaded")).alias("repeated"),
        *(count(c).alias(c) for c in COUNTS[2:]),
    )
    ledger = add_rows(files, target, "loaded_files", base)
    tables = {"clicks": clicks.all, "rejected_lines": add_rows(rejected, target, "rejected_lines", base).all, "loaded_files": ledger.all}
    commit(spark, target, tables, base)
    return read_stored(spark, target, ledger.all).join(names, "file_name", "left_semi").select("file_name", "n_lines", *COUNTS)


def combine_feeds(spark: SparkSession, raw_clicks: DataFrame, lines: DataFrame, target: str) -> DataFrame:
    """Stores the tracking server's clicks and those of CSV exports as one click table; returns what each feed brings per source.

    `lines` are all lines of the exports (file_name, line_no, line); a quoted field may hold line breaks.  A
    click that both feeds have is the tracking server's; of several exported records the first by file name and line
    counts.  `target` gets the tables `clicks` and `rejected`, in place of earlier ones.
    """
    tracked, malformed = split_clicks(raw_clicks, [c for c in EXPORT_COLUMNS if c in raw_clicks.columns])
    work = new_work_dir(spark, "judged-records")
    _judged_lines(join_record_lines(lines)).write.partitionBy("outcome").parquet(work)
    judged = spark.read.schema(_judged_lines(lines).schema).parquet(work)
    rest = F.struct("file_name", "line_no", *(c for c in _CLICK if c != "click_id"))
    first = judged.where("outcome = 'read'").groupBy("click_id").agg(F.min(rest).alias("first")).select("click_id", "first.*")
    exported = first.join(tracked.select("click_id"), "click_id", "left_anti")
    clicks = tracked.select(*_CLICK, F.lit("tracked").alias("feed")).unionByName(exported.select(*_CLICK, F.lit("exported").alias("feed")))
    rejected = judged.where("outcome in ('unreadable', 'malformed')").select("file_name", "line_no", "line", F.col("outcome").alias("reason"))
    of_log = malformed.select(
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("line_no"),
        F.to_json(F.struct(*raw_clicks.columns)).alias("line"), F.lit("malformed").alias("reason"),
    )
    version = replace_tables(spark, target, {"clicks": clicks, "rejected": rejected.unionByName(of_log)})
    return read_stored(spark, target, version.tables["clicks"]).groupBy("utm_source").agg(
        F.count_if(F.col("feed") == "tracked").alias("tracked_clicks"), F.count_if(F.col("feed") == "exported").alias("exported_clicks"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
    )
