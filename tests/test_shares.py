"""Joins and distinct counts keep their tasks small, whatever the shuffle partitions and however frequent a key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spokehouse.operators import aggregate_by_key, left_lookup, shared_lookup, shares, shares_of
from spokehouse.plans import gold, insights, reports


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Tasks of about 1,000 rows, joins that shuffle, and few shuffle partitions."""
    monkeypatch.setattr(shares.shares_of, "__defaults__", (1000,))
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "2"}
    before = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.fixture
def lines(spark):
    """A tenth of the lines without a key, a third with the key 7."""
    return spark.range(20_000).selectExpr("CASE WHEN id % 10 = 0 THEN NULL WHEN id % 3 = 0 THEN 7 ELSE id END AS k",
                                          "id % 50 AS a", "nullif(id % 300, 0) AS b", "cast(id % 997 AS int) AS deal")


def largest_task(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_shared_lookup_equals_left_lookup(spark, small_tasks, lines):
    side = spark.range(30_000).selectExpr("id % 20000 AS i", "id AS key")
    got = shared_lookup(lines, "k", side, "i", ["key"], shares_of(lines, "k"), "deal")
    expected = left_lookup(lines, "k", side, "i", ["key"], unique=True)
    assert got.columns == expected.columns
    assert got.count() == expected.count()
    assert got.exceptAll(expected).isEmpty()


def test_fact_lines_of_a_hot_customer_are_spread(spark, small_tasks, monkeypatch):
    monkeypatch.setattr(gold, "broadcast_if_small", lambda side: side)
    sales = spark.range(20_000).selectExpr(
        "concat('S', id) AS sls_ord_num", "concat('P', id % 5000) AS sls_prd_key", "if(id % 3 = 0, 7, id) AS sls_cust_id",
        *[f"date'2024-01-05' AS sls_{c}_dt" for c in ("order", "ship", "due")],
        *[f"1 AS sls_{c}" for c in ("sales", "quantity", "price")])
    products = spark.range(5000).selectExpr("concat('P', id) AS product_number", "id AS product_key")
    customers = spark.range(20_000).selectExpr("id AS customer_id", "id AS customer_key")
    fact = gold.fact_sales(sales, products, customers)
    assert fact.where("customer_key IS NOT NULL AND product_key IS NOT NULL").count() == 20_000
    assert largest_task(fact) < 3000  # the hot customer has 6,667 lines


def test_aggregate_by_key_equals_plain_counts(small_tasks, lines):
    totals = [F.sum("a").alias("total"), F.max("b").alias("most")]
    got = aggregate_by_key(lines, "k", {"n_a": "a", "n_b": "b"}, totals)
    expected = lines.groupBy("k").agg(F.count_distinct("a").alias("n_a"), F.count_distinct("b").alias("n_b"), *totals)
    got = got.select(*expected.columns)
    assert got.schema == expected.schema
    assert got.count() == expected.count()
    assert got.exceptAll(expected).isEmpty()


def test_reports_deal_lines_to_as_many_tasks_as_they_fill(spark, small_tasks):
    fact = spark.range(20_000).selectExpr(
        "concat('S', id) AS order_number", "id % 400 AS product_key", "id % 3000 AS customer_key",
        "date'2024-01-05' AS order_date", "1 AS sales_amount", "1 AS quantity")
    for measures in (reports.customer_measures(fact), reports.product_measures(fact)):
        plan = measures._jdf.queryExecution().executedPlan().toString()
        assert ", 20), REPARTITION_BY_NUM" in plan


def test_country_report_counts_each_order_once(spark, small_tasks, monkeypatch):
    monkeypatch.setattr(insights, "broadcast_if_small", lambda side: side)
    # customer 0 has half of the lines; every order has two lines
    fact = spark.range(20_000).selectExpr(
        "concat('S', id div 2) AS order_number", "if(id div 2 % 2 = 0, 0, id div 2 % 1000) AS customer_key",
        "date'2024-01-05' AS order_date", "1 AS sales_amount")
    customers = spark.range(1000).selectExpr("id AS customer_key", "id AS customer_id", "if(id = 0, 'A', 'B') AS country")
    report = insights.report_customers_by_country(fact, customers)
    assert ", 20), REPARTITION_BY_NUM" in report._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, report.collect())) == [("A", 1, 5000, 10_000), ("B", 999, 5000, 10_000)]
