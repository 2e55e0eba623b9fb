"""Materialise an intermediate result so that every reader sees the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokehouse.session import checkpoint_root, scratch_root


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: computed once, stored in the shared checkpoint
    folder, lineage cut.  Survives the loss of executors, unlike a local
    checkpoint or a cache.  Partitions and their order are kept."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame) -> DataFrame:
    """Like ``materialize``, for large tables: compressed Parquet columns, of which a reader
    takes only those it needs.  Rows may come back in another order."""
    spark = df.sparkSession
    path = scratch_root(spark, "stored")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
