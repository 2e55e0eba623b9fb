"""Streaming cleansing and daily totals of sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.plans.deliveries import DELIVERED
from spokehouse.plans.silver import silver_crm_sales_details
from spokehouse.sources.warehouse import PART, Warehouse
from spokehouse.streaming.sources import publish_batch, run_to_end

DAILY_COLUMNS = ["order_date", "order_lines", "orders", "total_sales", "total_quantity"]
_MONTH = "_month"


def stream_silver_sales(raw_sales: DataFrame, warehouse: Warehouse, checkpoint: str) -> DataFrame:
    """Cleanse a stream of raw sales lines into ``silver.crm_sales_details`` (no state across rows).

    A stream without a checkpoint starts the table anew; later micro-batches are appended.  A replayed batch
    replaces its own part, so a restart leaves no duplicates or gaps.  Runs until the available input is consumed and
    returns the table's lines from the raw table, without those of extract deliveries.
    """
    query = raw_sales.writeStream.foreachBatch(
        lambda batch, batch_id: publish_batch(warehouse, silver_crm_sales_details(batch), batch_id,
                                               "crm_sales_details")) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    run_to_end(query)
    stored = warehouse.read("silver", "crm_sales_details", hidden=True)
    return stored.where(~F.col(PART).startswith(DELIVERED)).drop(PART)


def stream_daily_sales(raw_sales: DataFrame, warehouse: Warehouse, checkpoint: str) -> DataFrame:
    """Running totals per order date, ``report.daily_sales``, from a stream of raw sales lines.

    Each micro-batch is summed up per order and day and appended to ``silver.daily_orders``.  The days that it touches
    are then computed again from that table, so late lines update their own day and distinct orders stay exact.
    Only the months of those days are read.  A replayed batch replaces its own part, and days are
    replaced by their full totals, so nothing counts twice.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        orders = silver_crm_sales_details(batch).where(F.col("sls_order_dt").isNotNull()) \
            .groupBy(F.col("sls_order_dt").alias("order_date"), F.col("sls_ord_num").alias("order_number")) \
            .agg(F.count(F.lit(1)).alias("order_lines"), F.sum("sls_sales").alias("total_sales"),
                 F.sum("sls_quantity").alias("total_quantity")) \
            .withColumn(_MONTH, F.date_format("order_date", "yyyy-MM"))
        publish_batch(warehouse, orders, batch_id, "daily_orders", (_MONTH,))
        stored = warehouse.read("silver", "daily_orders", hidden=True)
        mine = stored if batch_id == 0 else stored.where(F.col(PART) == f"batch-{batch_id}")
        months = [r[0] for r in mine.select(_MONTH).distinct().collect()]
        days = mine.select("order_date").distinct()
        totals = stored.where(F.col(_MONTH).isin(months)).join(days, "order_date", "left_semi") \
            .groupBy("order_date", "order_number") \
            .agg(*[F.sum(c).alias(c) for c in ("order_lines", "total_sales", "total_quantity")]) \
            .groupBy("order_date") \
            .agg(F.sum("order_lines").alias("order_lines"), F.count("order_number").alias("orders"),
                 F.sum("total_sales").alias("total_sales"), F.sum("total_quantity").alias("total_quantity"))
        if batch_id > 0:
            totals = totals.unionByName(warehouse.read("report", "daily_sales").join(days, "order_date", "left_anti"))
        warehouse.publish(totals.select(*DAILY_COLUMNS), "report", "daily_sales")

    query = raw_sales.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    run_to_end(query)
    return warehouse.read("report", "daily_sales")
