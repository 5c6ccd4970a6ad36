"""Raw CSV click exports, one table row per text line.

Each export file has its own header on line 1, naming its columns in any
order; files may carry extra columns.  Fields follow RFC 4180 (quoted fields
may hold commas; a doubled quote stands for one quote).  Parsing runs as
Spark expressions on every line in parallel: the header of each file is
joined to its lines by file name, fields are split with a regular expression,
and each wanted column is looked up by its position in that file's header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.functions.missing import missing_to_null
from clickyield.sources.csv_records import read_csv_records

# One CSV field: a quoted field whose inner quotes are doubled, or an unquoted
# run without commas or quotes.  Lines are read with a comma put in front, so
# every field follows one, the first and empty ones too.  The possessive
# quantifiers never step back, which keeps fields of any length off the stack.
_FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
_FIELDS = f",({_FIELD})"
_LINE = rf"\A(?:,(?:{_FIELD}))*+\z"

# Columns an export binds by name, and the type each is read as.
EXPORT_COLUMNS = {
    "click_id": "bigint",
    "user_id": "string",
    "session_id": "string",
    "timestamp": "string",
    "product_asin": "string",
    "product_price": "double",
    "device_type": "string",
    "utm_source": "string",
    "utm_medium": "string",
    "utm_campaign": "string",
}


def _split_fields(line: F.Column) -> F.Column:
    """Array of unquoted field texts of a well-formed CSV line."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELDS), F.lit(1))
    return F.transform(
        raw,
        lambda f: F.when(
            f.startswith('"'),
            F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - F.lit(2)), '""', '"'),
        ).otherwise(f),
    )


def _well_formed(line: F.Column) -> F.Column:
    return F.concat(F.lit(","), line).rlike(_LINE)


def split_export_lines(click_files: DataFrame, salt_buckets: int = 16) -> DataFrame:
    """Data lines of every export with their file's header fields attached.

    Returns (file_name, line_no, line, header, fields, status) for every line
    except headers and blank lines; status is 'ok', or 'unreadable' when the
    quoting is broken or the field count differs from the header's.

    The header lookup is salted on line_no (headers replicated per salt), so
    one very large export file is spread over `salt_buckets` tasks.
    """
    lines = click_files.select("file_name", "line_no", "line")
    headers = lines.where(F.col("line_no") == 1).select(
        F.col("file_name").alias("_file"),
        _split_fields(F.col("line")).alias("header"),
        F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))).alias("_salt"),
    )
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).withColumn(
        "_salt", F.pmod(F.col("line_no"), F.lit(salt_buckets)).cast("int")
    )
    cond = (data["file_name"] == headers["_file"]) & (data["_salt"] == headers["_salt"])
    joined = data.join(headers, cond, "left").drop("_file", "_salt")
    well_formed = _well_formed(F.col("line"))
    fields = F.when(well_formed, _split_fields(F.col("line")))
    ok = well_formed & F.col("header").isNotNull() & (F.size(fields) == F.size(F.col("header")))
    return joined.select(
        "file_name",
        "line_no",
        "line",
        "header",
        fields.alias("fields"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("unreadable")).alias("status"),
    )


def _bind(name: str, dtype: str) -> F.Column:
    # Safe in any evaluation order: a missing column or a short line gives NULL.
    pos = F.array_position(F.col("header"), F.lit(name))
    text = missing_to_null(F.try_element_at(F.col("fields"), F.when(pos > 0, pos.cast("int"))))
    if dtype == "string":
        return text.alias(name)
    return text.try_cast(dtype).alias(name)


def bind_export_columns(split: DataFrame) -> DataFrame:
    """Split lines with typed columns bound by header name in place of their header and fields.

    An unreadable line has NULL in all of them.
    """
    readable = split.withColumn("fields", F.when(F.col("status") == "ok", F.col("fields")))
    return readable.select("file_name", "line_no", "line", "status", *[_bind(n, t) for n, t in EXPORT_COLUMNS.items()])


def read_click_exports(click_files: DataFrame) -> DataFrame:
    """Typed click rows of every readable data line, repeats included.

    Missing tokens become NULL; other text is kept exactly.  click_id is read
    as an integer, product_price as a number, timestamp stays text.
    """
    rows = bind_export_columns(split_export_lines(click_files))
    return rows.where(F.col("status") == "ok").drop("line", "status")


def read_click_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed click rows from the CSV export files under `path`, each file bound by its own header.

    Spark's CSV reader applies the first file's header to every file by
    position, so files whose columns come in different orders would be misread.
    """
    return read_click_exports(read_csv_records(spark, path))
