"""String helpers with the source system's semantics.

The source compares strings case-insensitively and ignores trailing spaces,
while leading spaces count.  Joins on string keys therefore use
``match_key``; trimming removes the space character only (tabs and other
whitespace survive), which is exactly what Spark's ``trim`` does.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(col: Column | str) -> Column:
    """Remove leading and trailing space characters (not tabs)."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def match_key(col: Column | str) -> Column:
    """Normalise a string key for equality: upper case, trailing spaces removed."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.rtrim(c))


def has_outer_spaces(col: Column | str) -> Column:
    """True when the value has a space at either end; NULL stays unflagged."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c != F.trim(c), F.lit(False))
