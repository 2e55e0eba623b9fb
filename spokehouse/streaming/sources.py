"""What streams share: Parquet files arriving in a folder, and tables that grow by micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.schemas import BRONZE_DDL
from spokehouse.sources.raw_tables import conform
from spokehouse.sources.warehouse import PART, Warehouse


def file_stream(spark: SparkSession, folder: str, pattern: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` whose names match ``pattern``.

    The schema is taken from the files present at start (streams need a fixed
    schema); each file is read once, in arrival order.
    """
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def raw_table_stream(spark: SparkSession, folder: str, table: str, pattern: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """A raw table read as a stream of appended files, with its declared schema.

    The table is one file of ``folder`` or a folder of part files, unless ``pattern`` names its files in ``folder``.
    """
    stream = file_stream(spark, folder, pattern, files_per_batch) if pattern \
        else table_stream(spark, folder, table, files_per_batch)
    return conform(stream, BRONZE_DDL[table])


def table_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A table read as a stream of appended files; it is one file of ``folder`` or a folder of part files."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{table}.parquet")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isDirectory():
        return file_stream(spark, f"{folder}/{table}.parquet", "*.parquet", files_per_batch)
    return file_stream(spark, folder, f"{table}.parquet", files_per_batch)


def publish_batch(warehouse: Warehouse, rows: DataFrame, batch_id: int, table: str,
                  partition_by: tuple[str, ...] = ()) -> None:
    """Start a silver table anew with a stream's first batch; add any other batch as a part of its own."""
    if batch_id == 0:
        warehouse.publish(rows, "silver", table, partition_by)
    else:
        warehouse.add_parts(rows.withColumn(PART, F.lit(f"batch-{batch_id}")), "silver", table, partition_by)


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to drain its input and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
