"""Missing-value tokens in text columns.

Click logs and CSV exports spell a missing value in many ways.  Only the exact
strings below count as missing; any other text (including different case or
surrounding white space) is kept as it stands.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "no value", compared exactly (case-sensitive, untrimmed).
MISSING_TOKENS = ["", "NA", "N/A", "n/a", "NaN", "nan", "null", "NULL", "None", "<NA>", "#N/A"]


def missing_to_null(col: Column | str) -> Column:
    """The text value, or NULL when it is NULL or one of MISSING_TOKENS."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(MISSING_TOKENS), c)


def is_missing(col: Column | str) -> Column:
    """True when the text is NULL or one of MISSING_TOKENS; never NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.isin(MISSING_TOKENS)
