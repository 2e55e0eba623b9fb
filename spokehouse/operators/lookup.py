"""Left join of a large table to a lookup table that may repeat its keys.

It is one join.  Spark broadcasts the lookup side when its size in bytes allows
it (``broadcast_if_small`` measures sides that Spark can't estimate), and
otherwise shuffles both sides once.  A key with a large share of the
left rows (a guest customer, or NULL) is then split over several tasks by
adaptive execution, see ``session.RECOMMENDED_CONF``.  Adaptive execution can't
split the lookup side of a left join, so copies there are counted before the
shuffle and repeated after the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Copies are repeated in two steps, so no array is longer than this while
# there are fewer than its square of them.
_CHUNK = 100_000


# A side up to this size, as stored in memory, is broadcast.
MAX_BROADCAST_BYTES = 64 << 20


def broadcast_if_small(side: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``side``, marked for broadcast if all its values together stay below ``max_bytes``.

    Spark takes a checkpointed table for as large as the joins it came from
    might have made it, so its values are measured in one pass.
    """
    row = F.lit(16 * (len(side.columns) + 1)).cast("bigint")  # header, null bits and fixed-width values
    for name, kind in side.dtypes:
        if kind == "string":
            row = row + F.coalesce(F.octet_length(name), F.lit(0))
    size = side.agg(F.sum(row)).first()[0] or 0
    return F.broadcast(side) if size <= max_bytes else side


def repeat_rows(df: DataFrame, copies: str, number: str | None = None) -> DataFrame:
    """Each row ``copies`` times, without that column; ``number`` names a column that counts them from 0.

    Needs at least one copy of each row.
    """
    chunk, last = F.col("_chunk"), F.col(copies) - 1
    chunks = df.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(last / _CHUNK))).alias("_chunk"))
    numbers = F.sequence(chunk * _CHUNK, F.least(last, chunk * _CHUNK + (_CHUNK - 1)))
    repeated = chunks.select("*", F.explode(numbers).alias("_copy")).drop(copies, "_chunk")
    return repeated.withColumnRenamed("_copy", number) if number else repeated.drop("_copy")


def left_lookup(left: DataFrame, key: str, lookup: DataFrame, lookup_key: str, values: Sequence[str],
                unique: bool = False) -> DataFrame:
    """Left join adding ``values`` of ``lookup`` where ``left[key] = lookup[lookup_key]``.

    Every left row is kept; a key with several lookup rows repeats the left
    row, one without gives NULL values, as does a NULL key.  ``unique`` says
    that no lookup row occurs twice, which saves counting copies.
    """
    side = lookup.where(F.col(lookup_key).isNotNull()).select(F.col(lookup_key).alias("_lookup_key"), *values)
    match: Column = F.col(key) == F.col("_lookup_key")
    if unique:
        return left.join(side, match, "left").drop("_lookup_key")
    counted = side.groupBy(*side.columns).agg(F.count(F.lit(1)).alias("_copies"))
    joined = left.join(counted, match, "left").drop("_lookup_key") \
        .withColumn("_copies", F.coalesce("_copies", F.lit(1).cast("bigint")))
    return repeat_rows(joined, "_copies")
