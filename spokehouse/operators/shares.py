"""Deal rows to tasks by a key so that no task grows with the table.

A shuffle with a fixed number of partitions gives each task more rows as a
table grows, and one key with a large share of the rows (a guest customer) lands
whole in one task.  Here the number of tasks follows the number of rows, and
frequent keys are known, so that their rows can be dealt to several tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000
# Frequencies are estimated with an error of at most a few rows in this many.
_TRACKED = 10_000
_MOST_FREQUENT = 1_000


@dataclass(frozen=True)
class Shares:
    """How many tasks the rows of a table fill, which keys are frequent, and into how many pieces their rows are cut."""

    tasks: int
    frequent: tuple
    pieces: int

    def is_frequent(self, key: Column) -> Column:
        """True for the frequent keys and NULL."""
        return key.isNull() | key.isin(*self.frequent) if self.frequent else key.isNull()


def shares_of(rows: DataFrame, key: str, rows_per_task: int = ROWS_PER_TASK) -> Shares:
    """Measure how ``rows`` share the values of ``key``, in one pass over that column."""
    total, known, top = rows.select(F.col(key).alias("_key")).agg(
        F.count(F.lit(1)), F.count("_key"),
        F.expr(f"approx_top_k(_key, {_MOST_FREQUENT}, {_TRACKED}) FILTER (WHERE _key IS NOT NULL)")).first()
    frequent = {item: n for item, n in top or [] if 2 * n > rows_per_task}
    most = max([total - known, *frequent.values()])
    # small pieces, since several of them may meet in one task
    return Shares(max(2, -(-total // rows_per_task)), tuple(frequent), max(1, -(-4 * most // rows_per_task)))


def shared_lookup(left: DataFrame, key: str, lookup: DataFrame, lookup_key: str, values: Sequence[str],
                  shares: Shares, deal: str) -> DataFrame:
    """``left_lookup`` with a large table of distinct rows, for a ``left`` of which ``shares`` tells how it shares ``key``.

    ``deal`` names a column of evenly distributed integers from 0: it decides which of its tasks a row with a frequent key
    goes to.  Each of those tasks gets the lookup rows of that key.
    """
    pieces = F.lit(shares.pieces)
    dealt = left.withColumn("_piece", F.when(shares.is_frequent(F.col(key)), F.col(deal) % pieces).otherwise(0)) \
        .repartition(shares.tasks, key, "_piece")
    side = lookup.where(F.col(lookup_key).isNotNull())
    copies = F.when(shares.is_frequent(F.col(lookup_key)), pieces).otherwise(1)
    numbers = F.explode(F.sequence(F.lit(0), copies - 1)).alias("_of_piece")
    side = side.select(F.col(lookup_key).alias("_lookup_key"), *values, numbers) \
        .repartition(shares.tasks, "_lookup_key", "_of_piece")
    match = (F.col(key) == F.col("_lookup_key")) & (F.col("_piece") == F.col("_of_piece"))
    return dealt.join(side, match, "left").drop("_lookup_key", "_of_piece", "_piece")


def aggregate_by_key(rows: DataFrame, key: str, distinct: Mapping[str, str], totals: Sequence[Column]) -> DataFrame:
    """One row per ``key`` (NULL is one) with exact distinct counts and ``totals``.

    ``distinct`` maps the name of a count to the column whose values it counts.  All rows of a rare key meet in one
    task.  Those of a frequent key are dealt by the counted value, once for each count.  ``rows`` are read several
    times, so they should be stored.
    """
    shares = shares_of(rows, key)
    is_frequent = shares.is_frequent(F.col(key))
    # unlike several distinct counts, sets need no further shuffle; a rare key has few values
    rare = rows.where(~is_frequent).repartition(shares.tasks, key).groupBy(key) \
        .agg(*[F.size(F.collect_set(c)).cast("bigint").alias(name) for name, c in distinct.items()], *totals)
    frequent = rows.where(is_frequent)
    result = frequent.groupBy(key).agg(*totals)
    for name, column in distinct.items():
        counts = frequent.where(F.col(column).isNotNull()).select(F.col(key).alias("_key"), F.col(column).alias("_value")) \
            .repartition(shares.tasks, "_key", "_value").distinct().groupBy("_key").agg(F.count(F.lit(1)).alias("_count"))
        result = result.join(counts, F.col(key).eqNullSafe(F.col("_key")), "left") \
            .withColumn(name, F.coalesce("_count", F.lit(0).cast("bigint"))).drop("_key", "_count")
    return rare.unionByName(result)
