"""Rebuild validity ranges of versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.operators.lookup import repeat_rows

MAX_BLOCKS = 256
_SAMPLED_PER_BLOCK = 40


def _place(key: Column, start: Column) -> Column:
    return F.struct(key.alias("key"), start.alias("start"))


def _split_points(df: DataFrame, key: str, start: str, blocks: int) -> list[Column]:
    """Ascending places that cut ``df`` into blocks of about equal size, from a sample of bounded size."""
    kinds = dict(df.dtypes)
    place = _place(F.col(key), F.col(start))
    sample = df.select(place.alias("place"), F.rand(7).alias("_chance")).orderBy("_chance") \
        .limit(blocks * _SAMPLED_PER_BLOCK).orderBy("place") \
        .select(F.col("place.key").cast("string"), F.col("place.start").cast("string")).collect()
    cuts = dict.fromkeys(tuple(sample[i * len(sample) // blocks]) for i in range(1, blocks) if sample)
    return [_place(F.lit(k).cast(kinds[key]), F.lit(s).cast(kinds[start])) for k, s in cuts]


def _block_of(place: Column, cuts: Sequence[Column], first: int = 0) -> Column:
    """How many of the ascending ``cuts`` lie at or before ``place``, plus ``first``; found by halving."""
    if not cuts:
        return F.lit(first)
    middle = len(cuts) // 2
    return F.when(place < cuts[middle], _block_of(place, cuts[:middle], first)) \
        .otherwise(_block_of(place, cuts[middle + 1:], first + middle + 1))


def add_validity_end(df: DataFrame, key: str, start: str, tiebreak: Sequence[str], name: str) -> DataFrame:
    """Add column ``name``: the day before the next version's start.

    Versions share ``key`` (compared exactly, NULL keys forming one group) and
    are ordered by ``start`` and then ``tiebreak``, ascending with NULLs first.
    The last version gets NULL.  Two versions with one start date make the
    first end before it starts; that is kept and reported by the checks.

    All versions are cut into blocks of neighbours in that order, so a key with many
    versions (a NULL key can collect them) spreads over several tasks.  Each
    block is sorted once, and its last row looks at the first row of the next
    block.  Identical rows are counted before that: each of them is followed by a copy,
    except the last.
    """
    blocks = min(MAX_BLOCKS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    place = _place(F.col(key), F.col(start))
    block = _block_of(place, _split_points(df, key, start, blocks))
    firsts = df.groupBy(block.alias("_block")).agg(F.min(place).alias("_first")).orderBy("_block") \
        .select("_block", F.col("_first.key").cast("string"), F.col("_first.start").cast("string")).collect()
    kinds = dict(df.dtypes)
    borders = df.sparkSession.createDataFrame(
        [(a[0], *b[1:]) for a, b in zip(firsts, firsts[1:], strict=False)], "_before int, _key string, _start string") \
        .select("_before", _place(F.col("_key").cast(kinds[key]), F.col("_start").cast(kinds[start])).alias("_border"))

    counted = df.groupBy(*df.columns).agg((F.count(F.lit(1)) - 1).alias("_last"))
    in_order = Window.partitionBy("_block").orderBy(*[F.col(c).asc_nulls_first() for c in (key, start, *tiebreak)])
    followed = counted.withColumn("_block", block).withColumn("_next", F.lead(place).over(in_order)) \
        .join(F.broadcast(borders), F.col("_block") == F.col("_before"), "left") \
        .withColumn("_next", F.coalesce("_next", "_border"))
    rows = repeat_rows(followed.withColumn("_copies", F.col("_last") + 1), "_copies", number="_copy")
    following = F.when(F.col("_copy") < F.col("_last"), place).otherwise(F.col("_next"))
    end = F.when(following["key"].eqNullSafe(F.col(key)), F.date_sub(following["start"].cast("date"), 1))
    return rows.select(*df.columns, end.alias(name))
