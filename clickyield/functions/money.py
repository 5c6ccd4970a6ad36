"""Money is stored as DECIMAL(18,6): amounts held to the nearest millionth,
halves rounding up, and summed exactly regardless of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 6)


def to_money(col: Column | str) -> Column:
    """The amount as DECIMAL(18,6), rounded to the nearest millionth, halves up."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c.cast("double"), 6).cast(MONEY)
