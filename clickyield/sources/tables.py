"""Reading the tables of a data folder: `<root>/<table>.parquet`, or the folder's current version if it has versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickyield.sources.versions import read_tables


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table `name` of a data folder, as stored."""
    return read_tables(spark, root, [name])[name]


def read_click_log(spark: SparkSession, root: str) -> DataFrame:
    """The raw click log, every row as delivered (copies included)."""
    return read_table(spark, root, "click_log")


def read_click_files(spark: SparkSession, root: str) -> DataFrame:
    """Raw CSV export lines: (file_name, line_no, line)."""
    return read_table(spark, root, "click_files")
