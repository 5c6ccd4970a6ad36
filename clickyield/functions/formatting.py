"""Display text for report and scorecard values.

format_number rounds the binary double correctly (ties to even) and adds comma
thousands separators; infinities are written `inf` / `-inf`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _number(x: Column, decimals: int, separators: bool) -> Column:
    text = F.format_number(x, decimals)
    if not separators:
        text = F.regexp_replace(text, ",", "")
    return (
        F.when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .otherwise(text)
    )


def fixed(x: Column, decimals: int = 2, separators: bool = False) -> Column:
    """The number with `decimals` places, optionally with thousands separators."""
    return _number(x.cast("double"), decimals, separators)


def currency(x: Column, decimals: int = 2, separators: bool = True) -> Column:
    """'$' then the amount; a minus sign follows the '$' (e.g. $-12.00)."""
    return F.concat(F.lit("$"), _number(x.cast("double"), decimals, separators))


def percent(ratio: Column, decimals: int = 2) -> Column:
    """ratio * 100 with the given decimals and a trailing '%'."""
    return F.concat(_number(ratio.cast("double") * F.lit(100.0), decimals, False), F.lit("%"))


def integer_text(x: Column) -> Column:
    """The number as a plain integer text."""
    return x.cast("bigint").cast("string")
