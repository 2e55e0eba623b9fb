"""Keep the newest record per key.

The winner per key is the minimum of a sort struct, so Spark computes it as a
partial aggregate before the shuffle: a key that holds a third of all rows is
reduced to one row per map partition before it reaches its reducer.  The same
expression works on streaming DataFrames, where the state store keeps the
current winner per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANK_FIELD = "_rank"


def rank_struct(newest: str, tiebreak: Sequence[str]) -> Column:
    """A struct whose ascending order is: non-NULL ``newest`` first, later
    dates first, then ``tiebreak`` columns ascending with NULLs first (binary
    string order)."""
    c = F.col(newest)
    return F.struct(
        c.isNull().alias("_undated"),
        (-F.unix_date(c)).alias("_age"),
        *[F.col(t).alias(f"_t{i}") for i, t in enumerate(tiebreak)],
    )


def newest_per_key(df: DataFrame, key: str | Sequence[str], newest: str, tiebreak: Sequence[str],
                   keep_rank: bool = False) -> DataFrame:
    """One row per ``key``: the latest ``newest`` value wins, NULL dates lose,
    ties go to the first row in ascending order of ``tiebreak``.

    Rows equal on key, date and every tie-break column are interchangeable;
    callers pass every remaining column as a tie-break so the winner is unique.
    With ``keep_rank`` the winner's sort struct is kept as column ``_rank`` so
    that later records can be merged with the same rule (see ``upsert``).
    """
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in df.columns if c not in keys]
    ranked = df.select(*keys, rank_struct(newest, tiebreak).alias(RANK_FIELD), *payload)
    return best_per_key(ranked, keys).select(*df.columns, *([RANK_FIELD] if keep_rank else []))


def best_per_key(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``_rank`` struct."""
    payload = [c for c in ranked.columns if c not in keys and c != RANK_FIELD]
    best = F.min(F.struct(F.col(RANK_FIELD).alias(RANK_FIELD), F.struct(*payload).alias("_row"))).alias("_best")
    return ranked.groupBy(*keys).agg(best).select(
        *keys, F.col(f"_best.{RANK_FIELD}").alias(RANK_FIELD), *[F.col(f"_best._row.{c}").alias(c) for c in payload])
