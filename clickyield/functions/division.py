"""The three division rules the analytics use, plus clipping.

guarded_div  headline KPIs: 0 whenever the divisor is 0 or negative.
filled_div   grouped KPIs: a/b; for b = 0 it is +inf, -inf or 0 by the sign of a.
raw_div      variant comparison: as filled_div, but 0/0 is NULL.

Every rule evaluates `a / b` only when b != 0, so none raises under ANSI mode,
and none ever yields NaN (which would sort above +inf and pass `> x` filters).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _d(c: Column) -> Column:
    return c.cast("double")


def guarded_div(a: Column, b: Column) -> Column:
    """a / b when b > 0, else 0 (the headline-KPI rule)."""
    a, b = _d(a), _d(b)
    return F.when(b > 0, F.try_divide(a, b)).otherwise(F.lit(0.0))


def raw_div(a: Column, b: Column) -> Column:
    """a / b; for b = 0: +inf, -inf or NULL by the sign of a.  NULL in, NULL out."""
    a, b = _d(a), _d(b)
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(b != 0, F.try_divide(a, b))
        .when(a > 0, F.lit(INF))
        .when(a < 0, F.lit(-INF))
    )


def filled_div(a: Column, b: Column) -> Column:
    """As raw_div, but 0/0 is 0 (inputs are sums, never NULL)."""
    return F.coalesce(raw_div(a, b), F.lit(0.0))


def clip(x: Column, lo: float, hi: float) -> Column:
    """x limited to [lo, hi]; NULL stays NULL (greatest/least would skip it)."""
    return F.when(x.isNotNull(), F.least(F.greatest(x, F.lit(lo)), F.lit(hi)))
