"""Star schema: customer and product dimensions and the sales fact.

Dimensions get gap-free surrogate keys in a total order (see
``operators.surrogate``); the fact swaps natural keys for those surrogate
keys.  The three are built from one set of cleansed tables so that their keys
agree.  String keys match ignoring case and trailing spaces (leading spaces
count), as in the source system.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import match_key
from spokehouse.functions.codes import NOT_AVAILABLE
from spokehouse.operators import broadcast_if_small, left_lookup, number_rows, shared_lookup, shares_of
from spokehouse.plans.silver import SilverTables

CUSTOMER_COLUMNS = ["customer_id", "customer_number", "first_name", "last_name", "country",
                    "marital_status", "gender", "birthdate", "create_date"]
PRODUCT_COLUMNS = ["product_id", "product_number", "product_name", "category_id", "category",
                   "subcategory", "maintenance", "cost", "product_line", "start_date"]
FACT_COLUMNS = ["order_number", "product_key", "customer_key", "order_date", "shipping_date", "due_date",
                "sales_amount", "quantity", "price"]
_DEALS = 1 << 15


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Cleansed CRM customers left-joined to ERP demographics and locations.

    A repeated ERP id repeats the customer; a missing match leaves country and
    birth date NULL, and gender falls back from CRM to ERP to ``n/a``.
    """
    c = customers.select("cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_material_status",
                         "cst_gndr", "cst_create_date", match_key("cst_key").alias("_key"))
    a = demographics.select(match_key("cid").alias("_a_key"), F.col("bdate"), F.col("gen"))
    loc = locations.select(match_key("cid").alias("_l_key"), F.col("cntry"))
    joined = left_lookup(left_lookup(c, "_key", a, "_a_key", ["bdate", "gen"]), "_key", loc, "_l_key", ["cntry"])
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_material_status").alias("marital_status"),
        F.coalesce(F.nullif(F.col("cst_gndr"), F.lit(NOT_AVAILABLE)), F.col("gen"), F.lit(NOT_AVAILABLE))
        .alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> tuple[DataFrame, int]:
    """Customer dimension with ``customer_key`` 1..N by customer id, then the
    other columns (ascending, NULLs first).  Returns (dimension, row count)."""
    rows = customer_rows(customers, demographics, locations)
    return number_rows(rows, [F.col(c).asc_nulls_first() for c in CUSTOMER_COLUMNS], "customer_key")


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions (open-ended, even if they start in the future)
    enriched with their ERP category; a repeated category id repeats the product."""
    p = products.where(F.col("prd_end_dt").isNull()) \
        .select("prd_id", "prd_key", "prd_nm", "cat_id", "prd_cost", "prd_line", "prd_start_dt",
                match_key("cat_id").alias("_key"))
    g = categories.select(match_key("id").alias("_g_key"), "cat", "subcat", "maintenance")
    joined = left_lookup(p, "_key", g, "_g_key", ["cat", "subcat", "maintenance"])
    return joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_products(products: DataFrame, categories: DataFrame) -> tuple[DataFrame, int]:
    """Product dimension with ``product_key`` 1..N by start date, product
    number, then the other columns.  Returns (dimension, row count)."""
    rows = product_rows(products, categories)
    order = ["start_date", "product_number"] + [c for c in PRODUCT_COLUMNS if c not in ("start_date",
                                                                                      "product_number")]
    keyed, total = number_rows(rows, [F.col(c).asc_nulls_first() for c in order], "product_key")
    return keyed.select("product_key", *PRODUCT_COLUMNS), total


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleansed sales lines with surrogate keys instead of natural keys.

    Unmatched lines keep a NULL key; a repeated dimension row repeats the
    line.  The join reads the sales lines once.  A dimension whose keys are measured
    to be small is broadcast; otherwise the lines are dealt to as many tasks as they
    fill, those of a hot customer or product to several.
    """
    s = sales.withColumn("_p_key", match_key("sls_prd_key"))
    p = products.select(match_key("product_number").alias("_d_key"), "product_key")
    c = customers.select(F.col("customer_id").alias("_c_id"), "customer_key")
    # drawn while the lines are read, so a task that runs again deals them as before
    joined = s.withColumn("_deal", (F.rand(7) * _DEALS).cast("int"))
    for key, side, side_key, value in (("_p_key", p, "_d_key", "product_key"), ("sls_cust_id", c, "_c_id", "customer_key")):
        small = broadcast_if_small(side)
        if small is side:
            joined = shared_lookup(joined, key, side, side_key, [value], shares_of(s, key), "_deal")
        else:
            joined = left_lookup(joined, key, small, side_key, [value], unique=True)
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )


@dataclass(frozen=True)
class GoldTables:
    """Dimensions and fact of one load, with the dimensions' row counts."""

    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame
    customers_rows: int
    products_rows: int

    def as_dict(self) -> dict[str, DataFrame]:
        return {"dim_customers": self.dim_customers, "dim_products": self.dim_products,
                "fact_sales": self.fact_sales}


def build_gold(silver: SilverTables) -> GoldTables:
    """Both dimensions (materialised) and the fact, from one set of cleansed tables."""
    customers, n_customers = dim_customers(silver.crm_cust_info, silver.erp_cust_az12, silver.erp_loc_a101)
    products, n_products = dim_products(silver.crm_prd_info, silver.erp_px_cat_g1v2)
    fact = fact_sales(silver.crm_sales_details, products, customers)
    return GoldTables(customers, products, fact, n_customers, n_products)
