"""Parsing click timestamps.

A click time is wall-clock text `YYYY-MM-DD HH:MM:SS` (a space or `T` between
date and time), optionally followed by a dot and 1-6 fraction digits.  It is
parsed to TIMESTAMP_NTZ so it is never shifted between time zones.  Text of
another shape, or naming no real calendar instant (2026-02-30, hour 24,
second 60), is malformed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickyield.functions.missing import missing_to_null

CLICK_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def click_time(text: Column | str) -> Column:
    """Parsed TIMESTAMP_NTZ of a click-time text, NULL if missing or malformed.

    The pattern check fixes the accepted shape; the cast to TIMESTAMP_NTZ
    (which reads both the space and the `T` form, never shifts zones, and
    rejects impossible dates and times) fixes that it names a real instant.
    """
    t = missing_to_null(text)
    return F.when(t.rlike(CLICK_TIME_PATTERN), t.try_cast("timestamp_ntz"))


def is_malformed_time(text: Column | str) -> Column:
    """True when the text is present (not a missing token) but not a valid click time."""
    return missing_to_null(text).isNotNull() & click_time(text).isNull()
