"""Writing a report held as (line_no, line) rows to a text file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_report(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the report's lines in line_no order as one text file under `path`.

    A report is a few dozen lines, so a single output partition is bounded.
    """
    (
        lines.repartition(1)
        .sortWithinPartitions("line_no")
        .select(F.col("line").cast("string"))
        .write.mode(mode)
        .text(path)
    )
