"""Streaming upsert of the newest cleansed record per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spokehouse.plans.deliveries import merge_customers
from spokehouse.plans.silver import silver_crm_cust_info
from spokehouse.sources.warehouse import Warehouse
from spokehouse.streaming.sources import run_to_end


def stream_latest_customers(raw_customers: DataFrame, warehouse: Warehouse, checkpoint: str) -> DataFrame:
    """Keep, per customer id, the record the full cleansing would pick from
    the rows seen so far, in ``silver.crm_cust_info``.

    A stream without a checkpoint starts the table anew.  Each micro-batch is
    reduced to its best record per id (map-side) and merged into the table by the
    same ranking, so an older record arriving later never replaces a newer one and
    a replayed batch changes nothing.  Every batch writes the customer table once.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        ranked = silver_crm_cust_info(batch, keep_rank=True)
        if batch_id == 0:
            warehouse.publish(ranked, "silver", "crm_cust_info")
        else:
            merge_customers(warehouse, ranked)

    query = raw_customers.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    run_to_end(query)
    return warehouse.read("silver", "crm_cust_info")
