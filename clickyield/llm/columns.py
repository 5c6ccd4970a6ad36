"""Column helpers of the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickyield.session import checkpoint_root, discard, new_work_dir

# Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def free_name(df: DataFrame, name: str) -> str:
    """`name`, lengthened until no column of df has it in any letter case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def frozen(df: DataFrame) -> DataFrame:
    """df computed once and kept in the shared checkpoint folder, so that a lost executor costs no recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Like `frozen`, as a Parquet table: a fraction of a checkpoint's size where rows are many, but kept after the run."""
    folder = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class Scratch:
    """Stored intermediate tables that are deleted together once nothing reads them."""

    def __init__(self) -> None:
        self.folders: list[tuple[SparkSession, str]] = []

    def stored(self, df: DataFrame, purpose: str) -> DataFrame:
        folder = new_work_dir(df.sparkSession, purpose)
        df.write.parquet(folder)
        self.folders.append((df.sparkSession, folder))
        return df.sparkSession.read.schema(df.schema).parquet(folder)

    def clear(self) -> None:
        for spark, folder in self.folders:
            discard(spark, folder)
        self.folders.clear()


def uniform(*keys: Column) -> Column:
    """A number in [0, 1) that depends on the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) * F.lit(2.0**-53)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once.

    The optimizer copies a column's expression into a lambda that uses it, where
    it would run again for every element; a lambda's own variable is not copied.
    """
    return F.transform(F.array(value), body)[0]
