"""Customer and product reports over the star schema.

The fact is aggregated per surrogate key *before* it meets a dimension.
Within one load every non-NULL fact key exists exactly once in its
dimension, so this equals joining first and grouping by the dimension
attributes, but the join then touches one row per customer or product
instead of every sales line.  The lines are dealt to as many tasks as they fill,
and those of a customer holding a large share of all lines to several
(``operators.aggregate_by_key``).  It reads the fact several times, so pass a
stored one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse import DEFAULT_AS_OF
from spokehouse.functions import calendar_months, truncating_div, year_difference
from spokehouse.operators import aggregate_by_key

AGE_GROUPS = [(20, "Under 20"), (30, "20-29"), (40, "30-39"), (50, "40-49")]
AGE_GROUP_OTHER = "50 and above"
VIP_MIN_MONTHS = 12
VIP_MIN_SALES = 5000
HIGH_PERFORMER_SALES = 50000
MID_RANGE_SALES = 10000


def age_group(age: str) -> F.Column:
    """Age band; NULL ages fall into the last band, as in the source reports."""
    expr = None
    for upper, label in AGE_GROUPS:
        cond = F.col(age) < upper
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(AGE_GROUP_OTHER)


def spending_segment(lifespan: str, sales: str, new_label: str) -> F.Column:
    """VIP / Regular / new customer by months active and total sales."""
    long_lived = F.col(lifespan) >= VIP_MIN_MONTHS
    return F.when(long_lived & (F.col(sales) > VIP_MIN_SALES), "VIP") \
        .when(long_lived & (F.col(sales) <= VIP_MIN_SALES), "Regular") \
        .otherwise(new_label)


def _dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_date").isNotNull())


def customer_measures(fact: DataFrame) -> DataFrame:
    """Per customer_key over dated lines: orders, products, totals, first and last order."""
    counts = {"total_orders": "order_number", "total_products": "product_key"}
    return aggregate_by_key(_dated(fact), "customer_key", counts, [
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ])


def report_customers(fact: DataFrame, customers: DataFrame, as_of: date = DEFAULT_AS_OF,
                     as_written: bool = False) -> DataFrame:
    """One row per customer with a dated sale (orphan lines form one NULL-key row).

    ``as_written=True`` shows the distinct product count under the name
    ``lifespan`` (last column) and drops ``total_products``, as the original
    report view does; segment and monthly spend still use the month span.
    """
    measures = customer_measures(fact)
    dims = customers.select(
        "customer_key", "customer_number",
        F.concat(F.coalesce(F.col("first_name"), F.lit("")), F.lit(" "),
                 F.coalesce(F.col("last_name"), F.lit(""))).alias("customer_name"),
        year_difference(F.col("birthdate"), F.lit(as_of)).alias("age"),
    )
    joined = measures.join(dims, "customer_key", "left")
    report = joined.select(
        "customer_key",
        "customer_number",
        F.coalesce(F.col("customer_name"), F.lit(" ")).alias("customer_name"),
        "age",
        "total_orders", "total_sales", "total_quantity", "total_products", "last_order_date",
        calendar_months("first_order_date", "last_order_date").alias("lifespan"),
        calendar_months(F.col("last_order_date"), F.lit(as_of)).alias("recency"),
    )
    columns = [
        "customer_key", "customer_number", "customer_name", "age",
        age_group("age").alias("age_group"),
        spending_segment("lifespan", "total_sales", "NEW").alias("customer_segment"),
        "last_order_date", "recency", "total_orders", "total_sales", "total_quantity",
    ]
    avg_order = F.when(F.col("total_sales") == 0, F.lit(0).cast("bigint")) \
        .otherwise(truncating_div("total_sales", "total_orders")).alias("avg_order_value")
    avg_month = F.when(F.col("lifespan") == 0, F.col("total_sales")) \
        .otherwise(truncating_div("total_sales", "lifespan")).alias("avg_monthly_spend")
    if as_written:
        columns += [avg_order, avg_month, F.col("total_products").alias("lifespan")]
    else:
        columns += ["total_products", "lifespan", avg_order, avg_month]
    return report.select(*columns)


def product_measures(fact: DataFrame) -> DataFrame:
    """Per product_key over dated lines: orders, customers, totals, price mean."""
    # decimal quotients are off by less than 1e-11, and so is their mean
    unit = F.when(F.col("quantity") != 0,
                  F.col("sales_amount").cast("decimal(20,0)") / F.col("quantity").cast("decimal(10,0)"))
    counts = {"total_orders": "order_number", "total_customers": "customer_key"}
    return aggregate_by_key(_dated(fact), "product_key", counts, [
        F.min("order_date").alias("first_sale_date"),
        F.max("order_date").alias("last_sale_date"),
        F.sum("sales_amount").alias("total_sales"),
        F.sum("quantity").alias("total_quantity_sold"),
        F.avg(unit).alias("_avg_unit_price"),
    ])


def round_half_away(col: str, digits: int) -> F.Column:
    """Round a decimal half away from zero; a mean that is a tie but for its last digits counts as one."""
    return F.round(F.round(F.col(col), 9), digits).cast("double")


def report_products(fact: DataFrame, products: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """One row per product with a dated sale (orphan lines form one NULL-key row)."""
    measures = product_measures(fact)
    dims = products.select("product_key", "product_name", "category", "subcategory", "cost")
    joined = measures.join(dims, "product_key", "left")
    report = joined.select(
        "product_key", "product_name", "category", "subcategory", "cost", "last_sale_date",
        calendar_months(F.col("last_sale_date"), F.lit(as_of)).alias("recency_in_months"),
        calendar_months("first_sale_date", "last_sale_date").alias("lifespans"),
        "total_orders", "total_sales", "total_quantity_sold", "total_customers",
        round_half_away("_avg_unit_price", 1).alias("avg_selling_price"),
    )
    segment = F.when(F.col("total_sales") > HIGH_PERFORMER_SALES, "High-Performer") \
        .when(F.col("total_sales") >= MID_RANGE_SALES, "MID-Range").otherwise("Low-Performer")
    return report.select(
        "product_key", "product_name", "category", "subcategory", "cost", "last_sale_date",
        "recency_in_months", segment.alias("product_segment"), "lifespans", "total_orders", "total_sales",
        "total_quantity_sold", "total_customers", "avg_selling_price",
        F.when(F.col("total_orders") == 0, F.lit(0).cast("bigint"))
        .otherwise(truncating_div("total_sales", "total_orders")).alias("avg_order_revenue"),
        F.when(F.col("lifespans") == 0, F.col("total_sales"))
        .otherwise(truncating_div("total_sales", "lifespans")).alias("avg_monthly_revenue"),
    )


def approx_product_distinct_counts(fact: DataFrame, products: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct orders and customers per product (HyperLogLog sketches).

    Each group keeps a fixed-size sketch instead of its set of distinct
    values, so memory stays constant however long the sales history is.
    Small counts are exact and 2^14 registers keep large ones well inside 5%.
    """
    measures = _dated(fact).groupBy("product_key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_number", sketch_bits)).cast("double").alias("approx_orders"),
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_key", sketch_bits)).cast("double").alias("approx_customers"),
    )
    dims = products.select("product_key", "product_name", "category", "subcategory", "cost")
    return measures.join(dims, "product_key", "left") \
        .select("product_key", "product_name", "category", "subcategory", "cost", "approx_orders",
                "approx_customers")


def customer_spending(fact: DataFrame) -> DataFrame:
    """Per customer over all lines, dated or not: total spending, first and
    last order and the month span between them.

    Grouping on the fact's own key equals joining the customer dimension
    first: every non-NULL key of the fact is a dimension key of the same load.
    """
    return fact.groupBy("customer_key").agg(
        F.sum("sales_amount").alias("total_spending"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    ).withColumn("lifespan", calendar_months("first_order", "last_order"))


def customer_segment_counts(spending: DataFrame) -> DataFrame:
    """Customers per spending segment, largest first; NULL measures count as New."""
    labelled = spending.select("customer_key",
                               spending_segment("lifespan", "total_spending", "New").alias("customer_segment"))
    return labelled.groupBy("customer_segment") \
        .agg(F.count("customer_key").alias("total_customers")) \
        .orderBy(F.desc("total_customers"), "customer_segment")


def sales_by_age_group(report: DataFrame) -> DataFrame:
    """Customers and sales per age group of the customer report."""
    return report.groupBy("age_group").agg(
        F.count("customer_number").alias("total_customers"),
        F.sum("total_sales").alias("total_sales"),
    )
