"""Exact duplicates by sorting documents by content.

Sampled splitters cut the documents into ranges of content, Spark's external
sort brings equal texts next to each other, and neighbours are compared in
full.  The sort key is the beginning of the text, then its SHA-256, then the
document id, so the driver never samples whole texts and a group of copies that
holds a large share of all rows is itself cut into several ranges.  Groups that
cross a border are put together afterwards from at most two rows for each
partition.

Null texts count as empty.  Rows with a null id come last in their group.  Of
repeated rows (equal id and text) one stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from spokehouse.llm.workers import batch, map_batches
from spokehouse.operators import materialize

_SPLITTER_CHARS = 32
_GROUPS = ("doc_id bigint, keep_id bigint, group_size bigint, kept boolean, text_sha256 string, "
           "part int, at_border boolean")
_ARROW = pa.schema([("doc_id", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64()),
                    ("kept", pa.bool_()), ("text_sha256", pa.string()), ("part", pa.int32()),
                    ("at_border", pa.bool_())])


def _sorted_by_content(rows: DataFrame, keep: str) -> DataFrame:
    """``rows`` (with ``_id``, ``_text``) in content order, the id to keep first among equals."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    by_id = F.col("_id").asc_nulls_last() if keep == "smallest" else F.col("_id").desc_nulls_last()
    order = [F.substring("_text", 1, _SPLITTER_CHARS), F.col("_sha"), by_id]
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.withColumn("_sha", F.sha2(F.col("_text").cast("binary"), 256)) \
        .repartitionByRange(parts, *order).sortWithinPartitions(*order)


def _starts(texts: pa.Array, previous: str | None) -> np.ndarray:
    """Positions whose text differs from the one before."""
    new = np.ones(len(texts), bool)
    new[0] = previous is None or texts[0].as_py() != previous
    new[1:] = ~pc.equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
    return np.flatnonzero(new)


def _label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give each row the size and the first id of its run; only the ids of the open run are held."""
    part, previous, runs = TaskContext.get().partitionId(), None, 0
    held: list[pa.Array] = []
    sha = None

    def close(last: bool) -> Iterator[pa.RecordBatch]:
        size, keep_id = sum(map(len, held)), held[0][0].as_py()
        for i, ids in enumerate(held):
            n = len(ids)
            yield batch(_ARROW, doc_id=ids, keep_id=[keep_id] * n, group_size=[size] * n,
                        kept=[i == 0 and j == 0 for j in range(n)], text_sha256=[sha] * n, part=[part] * n,
                        at_border=[last or runs == 1] * n)

    for rows in batches:
        if not rows.num_rows:
            continue
        ids, texts, shas = rows.columns
        starts = _starts(texts, previous)
        previous = texts[-1].as_py()
        if not len(starts):
            held.append(ids)
            continue
        first, last = int(starts[0]), int(starts[-1])
        if first:
            held.append(ids[:first])
        if held:
            yield from close(last=False)
        if first < last and not runs:  # the partition's first run may continue another partition's last
            runs, sha, second = 1, shas[first].as_py(), int(starts[1])
            held = [ids[first:second]]
            yield from close(last=False)
            first, starts = second, starts[1:]
        if first < last:
            sizes = np.diff(starts)
            n = last - first
            kept = np.zeros(n, bool)
            kept[starts[:-1] - first] = True
            yield batch(_ARROW, doc_id=ids[first:last], keep_id=ids.take(pa.array(np.repeat(starts[:-1], sizes))),
                        group_size=pa.array(np.repeat(sizes, sizes)), kept=pa.array(kept),
                        text_sha256=shas[first:last], part=[part] * n, at_border=pa.array(np.zeros(n, bool)))
            runs += len(sizes)
        runs += 1
        held, sha = [ids[last:]], shas[last].as_py()
    if held:
        yield from close(last=True)


def exact_groups(docs: DataFrame, keep: str = "smallest", normalise: Callable[[Column], Column] | None = None,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for every document with its group of equal texts.

    Columns: doc_id, keep_id (the row that stays), group_size, kept,
    text_sha256 (of the normalised text in UTF-8).  ``normalise`` maps the text
    column to what is compared; by default texts are compared unchanged.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("_id"), (normalise or (lambda c: c))(text).alias("_text"))
    # stored, because splitters are sampled anew when a plan runs again
    runs = materialize(map_batches(_sorted_by_content(rows, keep), _label, _GROUPS))
    # at most two runs of each partition lie at its borders
    joined = runs.where("at_border and kept").groupBy("text_sha256") \
        .agg(F.min_by("keep_id", "part").alias("_keep_id"), F.sum("group_size").alias("_size"),
             F.min("part").alias("_part"), F.count(F.lit(1)).alias("_runs")) \
        .where("_runs > 1").withColumn("_border", F.lit(True))
    return runs.join(F.broadcast(joined.withColumnRenamed("text_sha256", "_sha")),
                     (F.col("at_border") == F.col("_border")) & (F.col("text_sha256") == F.col("_sha")), "left") \
        .select("doc_id", F.when(F.col("_border"), F.col("_keep_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                F.coalesce("_size", "group_size").alias("group_size"),
                (F.col("kept") & F.coalesce(F.col("part") == F.col("_part"), F.lit(True))).alias("kept"),
                "text_sha256")


def drop_exact_copies(docs: DataFrame, keep: str = "smallest", id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, with one row for each text."""
    columns = docs.columns
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in columns)).alias("_row"),
                       F.col(id_col).cast("long").alias("_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    ordered = _sorted_by_content(rows, keep)

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, previous, first = TaskContext.get().partitionId(), None, True
        for batch_ in batches:
            if not batch_.num_rows:
                continue
            texts = batch_.column(1)
            starts = _starts(texts, previous)
            previous = texts[-1].as_py()
            if len(starts):
                kept = batch_.select([0, 2]).take(pa.array(starts))
                flags = np.zeros(len(starts), bool)
                flags[0], first = first, False
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array([part] * len(starts), pa.int32()), pa.array(flags)],
                    names=["_row", "_sha", "_part", "_first"])

    found_schema = StructType([rows.schema["_row"], StructField("_sha", StringType()),
                               StructField("_part", IntegerType()), StructField("_first", BooleanType())])
    found = materialize(map_batches(ordered.select("_row", "_text", "_sha"), heads, found_schema))
    # a partition's first text may have begun in an earlier one: at most one row for each partition
    firsts = found.where("_first").select(F.col("_sha").alias("_text_sha"), F.col("_part").alias("_in"))
    again = found.select("_sha", "_part").join(
        F.broadcast(firsts), (F.col("_sha") == F.col("_text_sha")) & (F.col("_part") < F.col("_in")), "inner") \
        .select("_text_sha", "_in").distinct()
    return found.join(F.broadcast(again), (F.col("_sha") == F.col("_text_sha")) & (F.col("_part") == F.col("_in")),
                      "left_anti").select("_row.*")
