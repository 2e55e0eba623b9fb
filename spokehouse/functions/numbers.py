"""Integer arithmetic with the source system's semantics."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncating_div(numerator: str, denominator: str) -> Column:
    """``numerator div denominator`` for two named columns, truncating toward zero.

    Spark's ``div`` truncates toward zero (``-7 div 2 = -3``) and returns a
    bigint; dividing by zero gives NULL instead of an error.
    """
    return F.expr(f"`{numerator}` div nullif(`{denominator}`, 0)")
