"""Jobs that publish their result: the named table holds it, and a repeated call adds nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spokehouse import jobs
from spokehouse.schemas import BRONZE_DDL, RAW_TABLES
from spokehouse.sources.raw_tables import read_raw, table_path

TABLES = {
    "bronze_crm_sales_details": "bronze.crm_sales_details", "bronze_erp_loc_a101": "bronze.erp_loc_a101",
    "silver_crm_cust_info": "silver.crm_cust_info", "silver_crm_sales_details": "silver.crm_sales_details",
    "dim_customers": "gold.dim_customers", "dim_products": "gold.dim_products", "fact_sales": "gold.fact_sales",
    "report_customers": "report_customers", "report_products": "report_products",
    "report_customers_by_country": "report_customers_by_country",
}


@pytest.mark.parametrize("name", TABLES)
def test_named_table_holds_the_result(spark, sf_small, name):
    for _ in range(2):  # a refresh replaces the rows
        result = getattr(jobs, name)(spark, sf_small)
    stored = spark.table(TABLES[name])
    assert stored.columns == result.columns
    assert stored.count() == result.count() > 0
    assert stored.exceptAll(result).isEmpty()


@pytest.mark.parametrize("name", ["append_sales_delivery", "merge_customer_delivery", "stream_silver_sales",
                                  "stream_daily_sales", "stream_latest_customers"])
def test_second_call_adds_nothing(spark, sf_small, name):
    first = sorted(map(str, getattr(jobs, name)(spark, sf_small).collect()))
    assert first and sorted(map(str, getattr(jobs, name)(spark, sf_small).collect())) == first


def test_missing_extract_file_fails_the_load(spark, tmp_path):
    spark.createDataFrame([("d/source_crm/prd_info.csv", 1, "header")], "file_name string, line_no bigint, line string") \
        .write.parquet(f"{tmp_path}/extract_lines.parquet")
    with pytest.raises(FileNotFoundError):
        jobs.bronze_crm_cust_info(spark, str(tmp_path))


def test_one_dimension_alone_keeps_every_sale_at_its_customer(spark, sf_small, tmp_path):
    """A customer with a lower id shifts all surrogate keys."""
    for table in RAW_TABLES:
        read_raw(spark, sf_small, table).write.parquet(table_path(str(tmp_path), table))
    jobs.fact_sales(spark, str(tmp_path))

    def sales_by_customer() -> dict:
        joined = spark.table("gold.fact_sales").join(spark.table("gold.dim_customers"), "customer_key")
        return dict(joined.groupBy("customer_id").agg(F.sum("sales_amount")).collect())

    before = sales_by_customer()
    new = spark.createDataFrame([(-1, "AW-new", "Made", "Up", "S", "F", None)], BRONZE_DDL["crm_cust_info"])
    new.write.mode("append").parquet(table_path(str(tmp_path), "crm_cust_info"))
    assert jobs.dim_customers(spark, str(tmp_path)).where("customer_id = -1").first()["customer_key"] == 1
    assert sales_by_customer() == before


@pytest.mark.parametrize("name, table", [("stream_daily_sales", "crm_sales_details"),
                                         ("stream_ingest_deliveries", "extract_lines"),
                                         ("stream_silver_sales", "crm_sales_details"),
                                         ("stream_latest_customers", "crm_cust_info")])
def test_streams_read_a_table_of_part_files(spark, sf_small, tmp_path, name, table):
    spark.read.parquet(table_path(sf_small, table)).repartition(3).write.parquet(table_path(str(tmp_path), table))

    def rows(folder):
        result = getattr(jobs, name)(spark, folder)
        return sorted(map(str, result.drop("dwh_create_date").collect()))

    assert rows(str(tmp_path)) == rows(sf_small) != []
