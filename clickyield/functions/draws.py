"""Reproducible keyed draws.

A draw is a number in [0, 1) computed from a hash of a seed, a salt naming
its purpose, and the row's key, so it does not depend on partitioning, row
order or how many times a task is retried:

    s = seed | salt | key1 | key2 ...      (NULL keys written as \\N)
    u = int(first 13 hex digits of md5(s)) / 2^52
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_KEY = "\\N"
TWO_POW_52 = float(2**52)


def _as_text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(NULL_KEY))


def keyed_uniform(salt: str, *keys: Column | str, seed: int = 42) -> Column:
    """Uniform draw in [0, 1) keyed on (seed, salt, keys).

    Dates should be passed as DATE columns (written YYYY-MM-DD) and ids as
    integers (written in decimal); never key on a double.
    """
    s = F.concat_ws("|", F.lit(str(seed)), F.lit(salt), *[_as_text(k) for k in keys])
    return F.conv(F.substring(F.md5(s), 1, 13), 16, 10).cast("bigint") / F.lit(TWO_POW_52)


def pick_label(u: Column, labels: list[str]) -> Column:
    """labels[floor(u * len(labels))] for a draw u in [0, 1)."""
    idx = (F.floor(u * F.lit(len(labels))) + F.lit(1)).cast("int")
    return F.element_at(F.array(*[F.lit(x) for x in labels]), idx)
