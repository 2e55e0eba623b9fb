"""Streaming ingest of extract deliveries into the raw tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.plans.reconcile import union_all
from spokehouse.schemas import BRONZE_DDL, RAW_TABLES, column_names
from spokehouse.sources.extract import LINE_COLUMNS, REASON, parse_lines
from spokehouse.sources.warehouse import PART, Warehouse
from spokehouse.streaming.sources import run_to_end


def stream_ingest_deliveries(lines: DataFrame, warehouse: Warehouse, checkpoint: str) -> DataFrame:
    """Parse a stream of extract lines into the six raw tables ``bronze.*``; malformed lines go to ``quarantine.*``.

    A stream without a checkpoint starts the tables anew; later micro-batches are
    appended, each as a part that a replay replaces.  Files are recorded beside
    the checkpoint, and one that arrives again is skipped, so each file
    counts once across stops and restarts.  Returns per raw table its rows and
    rejected lines once the stream has drained.
    """
    spark, log = lines.sparkSession, f"{checkpoint}_files"

    def write(rows: DataFrame, layer: str, table: str, batch_id: int) -> None:
        if batch_id == 0:
            warehouse.publish(rows, layer, table)
        else:
            warehouse.add_parts(rows.withColumn(PART, F.lit(f"batch-{batch_id}")), layer, table)

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select(*LINE_COLUMNS)
        if warehouse.exists(log):  # a replayed batch may have recorded its own files already
            earlier = spark.read.parquet(log).where(F.col("batch_id") < batch_id).select("file_name").distinct()
            fresh = fresh.join(earlier, "file_name", "left_anti")
        fresh = fresh.persist(StorageLevel.DISK_ONLY)
        try:
            for table in RAW_TABLES:
                parsed = parse_lines(fresh, table)
                write(parsed.where(F.col(REASON).isNull()).select(*column_names(BRONZE_DDL[table])), "bronze", table,
                      batch_id)
                write(parsed.where(F.col(REASON).isNotNull()).select(*LINE_COLUMNS, REASON), "quarantine", table, batch_id)
            fresh.select("file_name").distinct().withColumn("batch_id", F.lit(batch_id)) \
                .write.mode("append").parquet(log)
        finally:
            fresh.unpersist()

    query = lines.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    run_to_end(query)

    def counted(table: str) -> DataFrame:
        rejected = warehouse.read("quarantine", table).agg(F.count(F.lit(1)).alias("rejected_lines"))
        return warehouse.read("bronze", table).agg(F.count(F.lit(1)).alias("row_count")) \
            .select(F.lit(table).alias("table_name"), "row_count", rejected.scalar().alias("rejected_lines"))

    return union_all([counted(t) for t in RAW_TABLES])
