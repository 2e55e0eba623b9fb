"""Laws that hold on any load: layer reconciliation, dense keys, estimates
within their bound, and results independent of partitioning."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from spokehouse import jobs


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request, sf_small, sf_odd):
    return sf_small if request.param == "small" else sf_odd


def test_layers_reconcile(spark, folder):
    rows = {(r["layer"], r["table_name"]): r for r in jobs.reconcile_layers(spark, folder).collect()}
    raw, silver = rows[("bronze", "crm_sales_details")], rows[("silver", "crm_sales_details")]
    fact = rows[("gold", "fact_sales")]
    assert silver["row_count"] == raw["row_count"]
    assert fact["row_count"] >= silver["row_count"]
    dated = jobs.fact_sales(spark, folder).where("order_date IS NOT NULL").agg(F.sum("sales_amount")).first()[0]
    assert rows[("report", "report_customers")]["sales_total"] == dated
    assert rows[("report", "report_products")]["sales_total"] == dated


def test_fact_rows_equal_sales_rows_when_keys_are_unique(spark, folder):
    repeated = jobs.check_customer_id_unique_gold(spark, folder).count() + \
        jobs.check_product_number_unique_gold(spark, folder).count()
    fact, sales = jobs.fact_sales(spark, folder).count(), jobs.silver_crm_sales_details(spark, folder).count()
    assert fact >= sales
    if repeated == 0:
        assert fact == sales


@pytest.mark.parametrize("name,key", [("dim_customers", "customer_key"), ("dim_products", "product_key")])
def test_keys_are_one_to_n(spark, folder, name, key):
    dim = getattr(jobs, name)(spark, folder)
    stats = dim.agg(F.min(key), F.max(key), F.count_distinct(key), F.count(F.lit(1))).first()
    assert tuple(stats) == (1, stats[3], stats[3], stats[3])


def test_estimates_within_five_percent(spark, folder):
    exact = {r["product_key"]: r for r in jobs.report_products(spark, folder).collect()}
    approx = {r["product_key"]: r for r in jobs.approx_product_distinct_counts(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for key, row in exact.items():
        for e, a in (("total_orders", "approx_orders"), ("total_customers", "approx_customers")):
            assert abs(approx[key][a] - row[e]) <= 0.05 * row[e]


def test_results_do_not_depend_on_partitioning(spark, folder):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("2", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(Counter(map(tuple, jobs.report_customers(spark, folder).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]
