"""Commercial analyses of cleansed sales: margins, returning customers, cross-selling, countries.

Each one aggregates the sales lines by its narrowest key first (combined on
the map side), so a customer or product with a large share of all lines is
small before anything is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from spokehouse.functions import calendar_months, match_key
from spokehouse.operators import broadcast_if_small, left_lookup, shared_lookup, shares_of, store


def customer_retention(sales: DataFrame) -> DataFrame:
    """Customers who order again, per month of first order and month since.

    Lines without a customer id or order date are left out.  A month in which
    no customer of a cohort ordered has no row.
    """
    monthly = sales.where(F.col("sls_cust_id").isNotNull() & F.col("sls_order_dt").isNotNull()) \
        .groupBy("sls_cust_id", F.trunc("sls_order_dt", "month").alias("_month")) \
        .agg(F.sum("sls_sales").alias("_sales"))
    # a customer has one row per month here, however many lines they ordered
    first = F.min("_month").over(Window.partitionBy("sls_cust_id"))
    active = monthly.select(first.alias("cohort_month"), "_month", "_sales") \
        .groupBy("cohort_month", calendar_months("cohort_month", "_month").alias("months_since")) \
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("_sales").alias("total_sales"))
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))) \
        .over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_customers", everyone).select(
        "cohort_month", "months_since", "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"), "total_sales")


def product_margins(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Profit per product number, each line costed with the version valid when it was ordered.

    That version is the last one to start on or before the order date; of
    equal starts the dearest counts.  Lines without such a version, amount or
    quantity are counted as uncosted.
    """
    complete = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    daily = sales.groupBy(match_key("sls_prd_key").alias("product_number"), "sls_order_dt").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count(F.when(complete, 1)).alias("_complete"),
        F.sum(F.when(complete, F.col("sls_sales"))).alias("_sales"),
        F.sum(F.when(complete, F.col("sls_quantity"))).alias("_quantity"))
    starts = products.where(F.col("prd_key").isNotNull() & F.col("prd_start_dt").isNotNull()) \
        .groupBy(match_key("prd_key").alias("_number"), F.col("prd_start_dt").alias("_from")) \
        .agg(F.max("prd_cost").cast("bigint").alias("_cost"))
    versions = starts.withColumn("_until", F.lead("_from").over(Window.partitionBy("_number").orderBy("_from")))
    valid = (F.col("product_number") == F.col("_number")) & (F.col("sls_order_dt") >= F.col("_from")) \
        & (F.col("_until").isNull() | (F.col("sls_order_dt") < F.col("_until")))
    costed = F.col("_cost").isNotNull()
    totals = daily.join(versions, valid, "left").groupBy("product_number").agg(
        F.coalesce(F.sum(F.when(costed, F.col("_sales"))), F.lit(0)).alias("total_sales"),
        F.coalesce(F.sum(F.col("_quantity") * F.col("_cost")), F.lit(0)).alias("total_cost"),
        F.sum(F.col("_lines") - F.when(costed, F.col("_complete")).otherwise(0)).alias("uncosted_lines"))
    profit = F.col("total_sales") - F.col("total_cost")
    return totals.select(
        "product_number", "total_sales", "total_cost", profit.alias("profit"),
        (F.lit(100.0) * profit / F.nullif(F.col("total_sales"), F.lit(0))).alias("margin_pct"), "uncosted_lines")


def products_bought_together(sales: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with common orders and lift.

    Lift compares the common orders with those expected if both products were
    ordered independently; above 1 they attract each other.
    """
    baskets = sales.where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull()) \
        .groupBy(match_key("sls_ord_num").alias("_order")) \
        .agg(F.collect_set(match_key("sls_prd_key")).alias("_products"))
    seen = Observation("orders")
    # a product paired with itself tells in how many orders it is, so the lines are read and shuffled once
    counted = store(baskets.observe(seen, F.count(F.lit(1)).alias("orders"))
                    .select(F.explode("_products").alias("product_a"), "_products")
                    .select("product_a", F.explode("_products").alias("product_b"))
                    .where(F.col("product_a") <= F.col("product_b"))
                    .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    orders = F.lit(seen.get["orders"])
    pairs = counted.where(F.col("product_a") < F.col("product_b"))
    per_product = counted.where(F.col("product_a") == F.col("product_b"))
    for side in ("a", "b"):
        pairs = pairs.join(per_product.select(F.col("product_a").alias(f"product_{side}"),
                                              F.col("orders_together").alias(f"orders_{side}")), f"product_{side}")
    expected = F.col("orders_a").cast("double") * F.col("orders_b")
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                        (F.col("orders_together").cast("double") * orders / expected).alias("lift"))


def report_customers_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, orders and dated sales per country of the customer dimension.

    Customers without a country and lines without a customer share the NULL row.  Orders are dealt to as many
    tasks as the lines fill.  The fact is read twice, so pass a stored one.
    """
    dated = fact.where(F.col("order_date").isNotNull())
    shares = shares_of(dated, "customer_key")
    order = match_key("order_number")
    baskets = dated.select("customer_key", order.alias("_order"), "sales_amount") \
        .repartition(shares.tasks, "customer_key", "_order") \
        .groupBy("customer_key", "_order").agg(F.sum("sales_amount").alias("_sales")) \
        .withColumn("_deal", F.pmod(F.hash("_order"), F.lit(1 << 15)))
    countries = customers.select("customer_key", "country")
    small = broadcast_if_small(countries)
    if small is countries:
        located = shared_lookup(baskets, "customer_key", countries, "customer_key", ["country"], shares, "_deal")
    else:
        located = left_lookup(baskets, "customer_key", small, "customer_key", ["country"], unique=True)
    bought = located.select("country", "_order", "_sales").repartition(shares.tasks, "country", "_order") \
        .groupBy("country", "_order").agg(F.sum("_sales").alias("_sales")).groupBy("country") \
        .agg(F.lit(0).cast("bigint").alias("total_customers"), F.count("_order").alias("total_orders"),
             F.sum("_sales").alias("total_sales"))
    living = customers.groupBy("country").agg(
        F.count_distinct("customer_id").alias("total_customers"), F.lit(0).cast("bigint").alias("total_orders"),
        F.lit(None).cast("bigint").alias("total_sales"))
    return living.unionByName(bought).groupBy("country").agg(
        *[F.sum(c).alias(c) for c in ("total_customers", "total_orders", "total_sales")])


def product_version_history(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every cleansed product version with its category and whether it is current.

    A category id that occurs twice repeats the version, as in the product dimension.
    """
    named = left_lookup(products.withColumn("_category", match_key("cat_id")), "_category",
                        categories.withColumn("_id", match_key("id")), "_id", ["cat", "subcat", "maintenance"])
    return named.select(
        F.col("prd_id").alias("product_id"), F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"), F.col("cat_id").alias("category_id"), F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"), "maintenance", F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"), F.col("prd_start_dt").alias("start_date"),
        F.col("prd_end_dt").alias("end_date"), F.col("prd_end_dt").isNull().alias("is_current"))
