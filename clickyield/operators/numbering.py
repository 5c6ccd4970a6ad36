"""Dense 1-based numbering of rows in a given order, without a single-task sort.

Ids follow the order of one or more columns whose combined values are unique
(for dimensions: the smallest click_id of each member).  The rows are
range-partitioned and the assignment is kept in the shared checkpoint folder, so
a retried task sees the same ranges.  Each range is numbered by itself and
starts after the ranges before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickyield.session import checkpoint_root


def number_rows(df: DataFrame, order_cols: list[str], id_col: str, start: int = 1) -> DataFrame:
    """df with `id_col` = start, start+1, ... in order of `order_cols` (unique)."""
    checkpoint_root(df.sparkSession)
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    # One row for each range.
    offsets = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size")).select(
        "_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset")
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_offset") + F.col("_local") + F.lit(start - 1)).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )
