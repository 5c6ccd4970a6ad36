r"""Reads CSV files whose quoted fields may hold line breaks, splitting large files over tasks.

Whether a line begins inside a quoted field depends on all lines before it.  But
what a line does is simple: starting outside or inside quotes, it ends outside or
inside.  So a line either keeps the state, flips it, or sets it whatever it was, and
a run of lines does one of these as well.  Every part of a file is first reduced to
what it does as a whole; from these few rows each part learns its first state, and then finds
its records by itself.  Only records of several lines are put together in a shuffle.

As in Python's csv module, a quote opens a field only at the field's beginning, and
what follows a closing quote belongs to the field.  Lines end with \n or \r\n.  A quote that is never closed
makes the rest of its file one record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Possessive quantifiers never step back, which keeps lines of any length off the stack.
_INSIDE = r'(?:[^"]++|"")*+'
_OPENED = rf'(?:(?:"{_INSIDE}"[^,]*+|(?!")[^,]*+),)*+"{_INSIDE}'
_OPEN_FROM_OUTSIDE = rf"\A{_OPENED}\z"
_OPEN_FROM_INSIDE = rf'\A{_INSIDE}(?:"[^,]*+,{_OPENED})?\z'


def _effects(line: Column) -> list[Column]:
    """flips: whether the line flips the state; sets: the state it leaves whatever came before, else NULL."""
    plain = F.instr(line, '"') == 0
    outside, inside = line.rlike(_OPEN_FROM_OUTSIDE), line.rlike(_OPEN_FROM_INSIDE)
    return [
        (~plain & outside & ~inside).cast("int").alias("flips"),
        F.when(~plain & (outside == inside), outside.cast("int")).alias("sets"),
    ]


def _after(rows: DataFrame, by: list[str], order: str) -> DataFrame:
    """Adds what all rows up to each one do together: `all_flips` and `all_sets`."""
    so_far = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    flipped = rows.withColumn("all_flips", F.sum("flips").over(so_far) % 2)
    # A set state as it would have to be at the beginning for the flips to lead to it.
    origin = F.when(F.col("sets").isNotNull(), F.col("sets").bitwiseXOR(F.col("all_flips").cast("int")))
    return flipped.withColumn("all_sets", F.last(origin, ignorenulls=True).over(so_far))


def _state(first: Column, flips: Column, sets: Column) -> Column:
    return F.coalesce(sets, first).bitwiseXOR(F.coalesce(flips, F.lit(0)).cast("int"))


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, line_no, line): every record of the files under `path`, blank ones too.

    line_no is the number of the record's first line in its file, from 1, and line
    the whole record, line breaks included.
    """
    return _records(
        spark.read.option("lineSep", "\n").text(path).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("part"),
            F.monotonically_increasing_id().alias("at"),
            F.col("value").alias("text"),
        )
    )


def join_record_lines(lines: DataFrame, part_lines: int = 100_000) -> DataFrame:
    """`read_csv_records` for files given as a table of all their lines (file_name, line_no, line)."""
    part = F.floor((F.col("line_no") - 1) / part_lines)
    return _records(lines.select("file_name", part.alias("part"), F.col("line_no").alias("at"), F.col("line").alias("text")))


def _records(lines: DataFrame) -> DataFrame:
    """Records from lines that have a place `at` in a `part` of their file."""
    ended = F.regexp_replace("text", r"\r\z", "")
    part = ["file_name", "part"]
    rows = _after(lines.select("*", *_effects(ended)), part, "at")
    within = Window.partitionBy(*part).orderBy("at")
    rows = rows.withColumn("nth", F.row_number().over(within))

    # One row for each part of a file.
    whole = rows.groupBy(*part).agg(
        F.max("nth").alias("n_lines"), F.max_by("all_flips", "nth").alias("flips"), F.max_by("all_sets", "nth").alias("sets")
    )
    whole = whole.withColumn("sets", F.col("sets").bitwiseXOR(F.col("flips").cast("int")))
    before = Window.partitionBy("file_name").orderBy("part")
    parts = _after(whole, ["file_name"], "part").select(
        *part,
        F.coalesce(F.lag(_state(F.lit(0), F.col("all_flips"), F.col("all_sets"))).over(before), F.lit(0)).alias("first"),
        (F.sum("n_lines").over(before) - F.col("n_lines")).alias("lines_before"),
    )

    placed = rows.join(parts, part).withColumn("line_no", F.col("nth") + F.col("lines_before"))
    ends_inside = _state(F.col("first"), F.col("all_flips"), F.col("all_sets"))
    placed = placed.withColumn("ends_inside", ends_inside).withColumn(
        "begins_inside", F.coalesce(F.lag("ends_inside").over(within), F.col("first"))
    )
    single = (F.col("begins_inside") == 0) & (F.col("ends_inside") == 0)
    short = placed.where(single).select("file_name", "line_no", ended.alias("line"))

    # A line that begins inside quotes belongs to the last record opened before it, maybe in an earlier part.
    opens = F.when(F.col("begins_inside") == 0, F.col("line_no"))
    pieces = placed.where(~single).select(*part, "line_no", "text", opens.alias("opens"))
    last = pieces.groupBy(*part).agg(F.max("opens").alias("opens"))
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select(*part, F.last("opens", ignorenulls=True).over(earlier).alias("carried"))
    so_far = Window.partitionBy(*part).orderBy("line_no")
    numbered = pieces.join(carried, part).withColumn(
        "record", F.coalesce(F.last("opens", ignorenulls=True).over(so_far), F.col("carried"))
    )
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))), lambda p: p["text"]), "\n")
    long = numbered.groupBy("file_name", "record").agg(F.regexp_replace(joined, r"\r\z", "").alias("line"))
    return short.union(long.select("file_name", "record", "line"))
