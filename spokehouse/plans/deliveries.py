"""Incremental deliveries into the cleansed layer.

``merge_customer_delivery`` upserts delivered customers into
``silver.crm_cust_info`` (newest record per id wins, by the same rule as the full
cleansing), and ``append_sales_delivery`` appends the cleansed sales lines of
each delivered file to ``silver.crm_sales_details`` exactly once.  The next star
schema built from the warehouse includes them.  Both are safe to re-run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.dedup import best_per_key
from spokehouse.plans.silver import silver_crm_cust_info, silver_crm_sales_details
from spokehouse.schemas import EXTRACT_FILES
from spokehouse.sources.extract import LINE_COLUMNS, REASON, parse_lines
from spokehouse.sources.warehouse import PART, Warehouse

DELIVERED = "file-"  # begins the name of a delivered file's part


def quarantine(warehouse: Warehouse, parsed: DataFrame, table: str) -> None:
    """Publish the malformed lines as ``quarantine.<table>``."""
    warehouse.publish(parsed.where(F.col(REASON).isNotNull()).select(*LINE_COLUMNS, REASON), "quarantine", table)


def merge_customers(warehouse: Warehouse, ranked: DataFrame) -> None:
    """Merge cleansed customers, with their ranks, into the cleansed customer table.

    The stored rows keep their ranks too, so the winner of an id doesn't depend on the order of
    arrival, and merging the same rows again changes nothing.
    """
    stored = warehouse.read("silver", "crm_cust_info", hidden=True).select(*ranked.columns)
    warehouse.publish(best_per_key(stored.unionByName(ranked), ["cst_id"]).select(*ranked.columns),
                      "silver", "crm_cust_info")


def merge_customer_delivery(warehouse: Warehouse, raw_customers: DataFrame, lines: DataFrame,
                            loaded_at: datetime | None = None) -> DataFrame:
    """Upsert the customers of every delivery in ``lines`` into the cleansed
    customer table, creating it from ``raw_customers`` first if needed."""
    if warehouse.current_version("silver", "crm_cust_info") is None:
        warehouse.publish(silver_crm_cust_info(raw_customers, loaded_at, keep_rank=True), "silver", "crm_cust_info")
    parsed = parse_lines(lines, "crm_cust_info")
    quarantine(warehouse, parsed, "crm_cust_info")
    merge_customers(warehouse, silver_crm_cust_info(parsed.where(F.col(REASON).isNull()), loaded_at, keep_rank=True))
    return warehouse.read("silver", "crm_cust_info")


def append_sales_delivery(warehouse: Warehouse, raw_sales: DataFrame, lines: DataFrame,
                          loaded_at: datetime | None = None) -> DataFrame:
    """Append each not-yet-loaded delivered sales file to the cleansed sales table,
    creating that from ``raw_sales`` first if needed.

    Each file becomes a part of its own and is then recorded as loaded; a
    restart between the two replaces the part instead of duplicating it.
    Stored lines are never rewritten.  The record names the version of the table,
    so after a full refresh the deliveries are loaded again.
    """
    table = "silver", "crm_sales_details"
    if warehouse.current_version(*table) is None:
        warehouse.publish(silver_crm_sales_details(raw_sales, loaded_at), *table)
    version, log = F.lit(warehouse.current_version(*table)), f"{warehouse.root}/silver/_loaded_sales_files"
    mine = lines.where(F.col("file_name").endswith(EXTRACT_FILES["crm_sales_details"]))
    if warehouse.exists(log):
        loaded = warehouse.spark.read.parquet(log).where(F.col("table_version") == version).select("file_name")
        mine = mine.join(loaded.distinct(), "file_name", "left_anti")
    files = mine.select("file_name").distinct().cache()
    if not files.isEmpty():
        parsed = parse_lines(mine, "crm_sales_details")
        quarantine(warehouse, parsed, "crm_sales_details")
        # a hash, because similar file names can clash as folder names
        delivered = parsed.where(F.col(REASON).isNull()) \
            .withColumn(PART, F.concat(F.lit(DELIVERED), F.sha2("file_name", 256)))
        warehouse.add_parts(silver_crm_sales_details(delivered, loaded_at, carry=(PART,)), *table)
        files.select("file_name", version.alias("table_version"), F.current_timestamp().alias("loaded_at")) \
            .write.mode("append").parquet(log)
    files.unpersist()
    return warehouse.read(*table)
