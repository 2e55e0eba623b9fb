"""Gap-free surrogate keys in a total order, computed in parallel.

A window ``row_number()`` without a partition would move a whole dimension
into one task.  Instead the rows are range-partitioned and sorted on the full
ordering, materialised (range bounds are sampled, so a recomputation could
move rows between partitions), and numbered per partition.  Each partition's
offset is the number of rows in the partitions before it; the offsets table
has one row per partition, so broadcasting it is bounded by the partition
count, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.operators.lookup import repeat_rows
from spokehouse.operators.materialize import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_rows(df: DataFrame, order: Sequence[Column], key: str,
                num_partitions: int | None = None) -> tuple[DataFrame, int]:
    """Prepend ``key`` = 1..N following ``order``; returns (rows, N).

    Rows that are equal on every ordering column are interchangeable, so the
    result is unique up to such ties when ``order`` covers all columns.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Identical rows are first collapsed (map-side) and then re-expanded with a
    # copy number, which makes every row distinct in the sort order: a large
    # group of copies is then split across range partitions like any other
    # rows, deterministically.  Copies are interchangeable, so keys are the same.
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    copies = repeat_rows(counted, "_copies", number="_copy")
    ordered = materialize(copies.repartitionByRange(parts, *order, F.col("_copy"))
                          .sortWithinPartitions(*order, F.col("_copy")).drop("_copy"))
    indexed = ordered.withColumn("_mid", F.monotonically_increasing_id()) \
        .withColumn("_part", F.shiftright("_mid", _ROW_BITS)) \
        .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS))
    counts = indexed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
                            "_n")
    offset_rows = offsets.collect()  # one small row per partition
    total = sum(r["_n"] for r in offset_rows)
    offset_df = spark.createDataFrame([(r["_part"], r["_offset"]) for r in offset_rows],
                                      "_part bigint, _offset bigint")
    keyed = indexed.join(F.broadcast(offset_df), "_part", "left") \
        .select((F.col("_offset") + F.col("_local") + 1).alias(key), *df.columns)
    return keyed, total
