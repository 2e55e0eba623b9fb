"""Even shards that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked.  All start in shards given by a hash.  In
each round a group's scattered members want to join the shard that holds most
of it, and move as far as that shard's quota allows.  Groups larger than a shard
wait until all others have gathered, so that they take no room from them.  A
group that is still scattered when nothing moves any more is united all the
same.  Then documents without links leave the shards that are too large, and if
those are too few, whole groups do.

Who may move is decided by ranges of a hash: the driver only sees the bytes of a
few thousand ranges for each shard, and the moves themselves are joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spokehouse.operators import materialize

MAX_ROUNDS = 8
_RANGE_BITS = 12
_PART = 0.0025  # of the mean size, what leaves a group at a time if it must be split
_QUOTA = 1.25  # of the mean size, while linked documents gather
_LARGE_GROUP = 0.5  # of the mean size
_UNEVEN = 0.01  # of the mean size, between the largest and the smallest shard
_FULL = 0.01  # a shard with less room than this part of the mean takes nobody


def _loads(state: DataFrame, shards: int) -> list[int]:
    found = dict(state.groupBy("shard").agg(F.sum("size")).collect())
    return [found.get(s, 0) for s in range(shards)]


def _move(state: DataFrame, wishes: DataFrame, chosen: list[tuple[int, int, int]], key: str) -> DataFrame:
    """``state`` with the chosen (key, range) moved to a shard; ``wishes`` adds ``key``, null for who stays."""
    moves = state.sparkSession.createDataFrame(chosen, "_key int, _chosen int, _to int")
    return materialize(wishes.join(F.broadcast(moves), (F.col(key) == F.col("_key")) & (F.col("range") == F.col("_chosen")),
                                   "left").withColumn("shard", F.coalesce("_to", "shard")).select(*state.columns))


def _gather(state: DataFrame, others: list[int]) -> DataFrame | None:
    """One round of propagation among linked documents; None if nobody can move.

    ``others`` is what the remaining documents take up in each shard.
    """
    shards = len(others)
    loads = [a + b for a, b in zip(_loads(state, shards), others, strict=True)]
    mean = sum(loads) / shards
    room = [_QUOTA * mean - load for load in loads]
    has_room = [s for s in range(shards) if room[s] > _FULL * mean]
    if not has_room:
        return None
    votes = state.groupBy("text_key", "shard").agg(F.sum("size").alias("bytes"))
    rank = F.struct("bytes", -F.col("shard"))
    leading = votes.groupBy(F.col("text_key").alias("_text")).agg(
        F.sum("bytes").alias("_bytes"), F.max_by("shard", rank).alias("_most"),
        F.max_by("shard", F.when(F.col("shard").isin(has_room), rank)).alias("_open"))
    # a group too large for one shard fills it and gathers the rest elsewhere; any other group leaves a full shard
    settled = (F.col("_bytes") > _LARGE_GROUP * mean) & (F.col("shard") == F.col("_most"))
    wishes = state.join(leading, F.col("text_key") == F.col("_text"), "left") \
        .withColumn("wish", F.when(~settled & (F.col("shard") != F.col("_open")), F.col("_open")))
    wanted = wishes.where("wish is not null").groupBy("wish", "range").agg(F.sum("size").alias("bytes")) \
        .orderBy("wish", "range").collect()  # at most a few thousand ranges for each shard
    chosen = []
    for row in wanted:
        if row["bytes"] <= room[row["wish"]]:
            room[row["wish"]] -= row["bytes"]
            chosen.append((row["wish"], row["range"], row["wish"]))
    return _move(state, wishes, chosen, "wish") if chosen else None


def _even_out(state: DataFrame, others: list[int]) -> DataFrame | None:
    """Move ranges of documents from large shards to small ones; None if that can't improve the sizes.

    Documents without a range stay.  The largest ranges are placed first.
    """
    return _even_out_in(state, others, [F.desc("bytes"), F.col("leaves"), F.col("range")])


def _split_groups(state: DataFrame, others: list[int]) -> DataFrame | None:
    """As ``_even_out``, but range by range, so that parts of one group leave together and others stay whole."""
    return _even_out_in(state, others, [F.col("leaves"), F.col("range")])


def _even_out_in(state: DataFrame, others: list[int], order: list[Column]) -> DataFrame | None:
    shards = len(others)
    loads = [a + b for a, b in zip(_loads(state, shards), others, strict=True)]
    mean = sum(loads) / shards
    over = [load - mean for load in loads]
    wishes = state.withColumn("leaves", F.when(F.col("shard").isin([s for s in range(shards) if over[s] > 0])
                                               & F.col("range").isNotNull(), F.col("shard")))
    offered = wishes.where("leaves is not null").groupBy("leaves", "range").agg(F.sum("size").alias("bytes")) \
        .orderBy(*order).collect()  # as above
    chosen = []
    for row in offered:
        to = min(range(shards), key=lambda s: over[s])
        if row["bytes"] < over[row["leaves"]] - over[to]:  # the larger of the two shards shrinks
            over[row["leaves"]] -= row["bytes"]
            over[to] += row["bytes"]
            chosen.append((row["leaves"], row["range"], to))
    return _move(state, wishes, chosen, "leaves") if chosen else None


def assign_shards(docs: DataFrame, shards: int = 8, max_rounds: int = MAX_ROUNDS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """A shard and a place in it for every document: doc_id, size, text_crc32, shard, slot.

    ``size`` is the text's bytes in UTF-8 plus one; shards have nearly equal sums
    of it, as far as single documents allow.  Equal texts share a shard, unless that is impossible
    because groups are large: then as few as needed are split.  ``slot`` numbers a shard's documents from 0 without gaps.  Null texts
    count as empty.  Repeated rows and null ids each get a place of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.xxhash64("doc_id", "text_key")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key"))
    rows = materialize(rows)
    groups = rows.groupBy(F.col("text_key").alias("_text")) \
        .agg(F.sum("size").alias("group_size"), F.count(F.lit(1)).alias("_members")).where("_members > 1")
    state = materialize(
        rows.join(groups, F.col("text_key") == F.col("_text"), "left").drop("_text", "_members")
        .withColumn("range", F.shiftrightunsigned(key, 64 - _RANGE_BITS).cast("int"))
        .withColumn("shard", F.pmod(key, F.lit(shards)).cast("int")))
    mean = sum(_loads(state, shards)) / shards
    single, fitting, larger = state.where("group_size is null"), state.where(F.col("group_size") <= mean), \
        state.where(F.col("group_size") > mean)
    fitting = _unite(_repeat(_gather, fitting, _loads(single.unionByName(larger), shards), max_rounds))
    larger = _repeat(_gather, larger, _loads(single.unionByName(fitting), shards), max_rounds)
    linked = fitting.unionByName(larger)
    single = _repeat(_even_out, single, _loads(linked, shards), max_rounds)

    def uneven() -> bool:
        loads = [a + b for a, b in zip(_loads(linked, shards), _loads(single, shards), strict=True)]
        return max(loads) - min(loads) > _UNEVEN * mean

    if uneven():  # too few documents without links: move whole groups
        by_text = F.shiftrightunsigned(F.xxhash64("text_key"), 64 - _RANGE_BITS).cast("int")
        whole = linked.withColumn("range", F.when(F.col("group_size") > mean, F.col("range")).otherwise(by_text))
        linked = _repeat(_even_out, whole, _loads(single, shards), max_rounds)
        if uneven():  # only large groups stand in the way, and there are at most shards / _UNEVEN of them
            parts = F.ceil(F.col("group_size") / (_PART * mean))
            cut = linked.withColumn("range", F.when(F.col("group_size") > _UNEVEN * mean, F.shiftleft(by_text, 16)
                                                    + F.pmod(F.shiftright(key, _RANGE_BITS), parts)).cast("int"))
            linked = _split_groups(cut, _loads(single, shards)) or linked
    return _with_slots(linked.unionByName(single))


def _unite(state: DataFrame) -> DataFrame:
    """``state`` with every group that is still scattered in the shard that holds most of it."""
    votes = state.groupBy("text_key", "shard").agg(F.sum("size").alias("bytes"))
    scattered = votes.groupBy(F.col("text_key").alias("_text")) \
        .agg(F.max_by("shard", F.struct("bytes", -F.col("shard"))).alias("_most"), F.count(F.lit(1)).alias("_shards")) \
        .where("_shards > 1")
    return materialize(state.join(scattered, F.col("text_key") == F.col("_text"), "left")
                       .withColumn("shard", F.coalesce("_most", "shard")).select(*state.columns))


def _repeat(step: Callable[[DataFrame, list[int]], DataFrame | None], state: DataFrame, others: list[int],
            max_rounds: int) -> DataFrame:
    for _ in range(max_rounds):
        moved = step(state, others)
        if moved is None:
            break
        state = moved
    return state


def _with_slots(state: DataFrame) -> DataFrame:
    """Number each shard's rows in many parts, then add the sizes of the parts before."""
    parts = int(state.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    state = state.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)))
    sizes = state.groupBy(F.col("shard").alias("_shard"), F.col("part").alias("_part")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("_shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_shard", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32")) - 1
    return state.withColumn("_place", place) \
        .join(F.broadcast(starts), (F.col("shard") == F.col("_shard")) & (F.col("part") == F.col("_part")), "inner") \
        .select("doc_id", "size", "text_crc32", "shard", (F.col("_start") + F.col("_place")).alias("slot"))
