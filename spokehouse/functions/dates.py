"""Date helpers.

Month and year differences count calendar boundaries crossed, as the source
system's reports do: 31 January to 1 February is one month, 31 December to
1 January one year.  Spark's ``months_between`` and ``timestampdiff`` measure
elapsed time instead, so they are not used.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str | date) -> Column:
    if isinstance(c, Column):
        return c
    if isinstance(c, date):
        return F.lit(c)
    return F.col(c)


def calendar_months(start: Column | str | date, end: Column | str | date) -> Column:
    """Month boundaries between two dates: 12*(year diff) + month diff."""
    a, b = _col(start), _col(end)
    return ((F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)).cast("int")


def year_difference(start: Column | str | date, end: Column | str | date) -> Column:
    """Year boundaries between two dates."""
    return (F.year(_col(end)) - F.year(_col(start))).cast("int")


def parse_yyyymmdd(col: Column | str) -> Column:
    """An integer date ``yyyymmdd`` as a date.

    NULL when the value is NULL or 0, when its decimal text is not eight
    characters long or when it is not a real calendar date.  The expression is
    short on purpose: a filter repeats it for each use of a date, and Java runs
    very long generated methods without compiling them.
    """
    c = _col(col)
    year_first = F.overlay(c.cast("string"), F.lit("-"), 7, 0)  # yyyymm-dd
    return F.when(c.between(10000000, 99999999), F.overlay(year_first, F.lit("-"), 5, 0).try_cast("date"))
