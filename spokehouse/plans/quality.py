"""Data-quality checks of one load.

Each ``check_*`` returns the offending rows (empty when clean) and each
``profile_*`` the distinct values of a coded column.  They are built on a
few generic operators so that new checks are one line each.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse import DEFAULT_AS_OF
from spokehouse.functions import has_outer_spaces, match_key
from spokehouse.operators import broadcast_if_small, left_lookup, materialize

OLDEST_BIRTHDATE = date(1924, 1, 1)
RAW_DATE_MIN = 19000101
RAW_DATE_MAX = 20500101


# Generic operators ---------------------------------------------------------

def duplicate_keys(df: DataFrame, key: str, count_name: str, flag_null: bool) -> DataFrame:
    """Key values on more than one row (NULL counts as one value); with
    ``flag_null`` a NULL key is reported even when it occurs once."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    offending = F.col(count_name) > 1
    if flag_null:
        offending = offending | F.col(key).isNull()
    return counted.where(offending)


def untrimmed(df: DataFrame, cols: Sequence[str], output: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` has a space at either end."""
    cond = None
    for c in cols:
        cond = has_outer_spaces(c) if cond is None else cond | has_outer_spaces(c)
    return df.where(cond).select(*output)


def domain(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of a column, compared exactly."""
    return df.select(col).distinct()


def left_unmatched(left: DataFrame, left_key: Column, right: DataFrame, right_key: Column) -> DataFrame:
    """Rows of ``left`` whose key (a NULL key included) equals no key of ``right``.

    The right side is reduced to its distinct keys first, so a large right
    table shrinks to one row per key on the map side before the anti join.
    """
    keys = right.select(right_key.alias("_right_key")).where(F.col("_right_key").isNotNull()).distinct()
    return left.join(keys, left_key == keys["_right_key"], "left_anti")


# Cleansed-layer checks -----------------------------------------------------

def check_customer_pk(customers: DataFrame) -> DataFrame:
    return duplicate_keys(customers, "cst_id", "row_count", flag_null=True)


def check_customer_key_spaces(customers: DataFrame) -> DataFrame:
    return untrimmed(customers, ["cst_key"], ["cst_key"])


def profile_marital_status(customers: DataFrame) -> DataFrame:
    return domain(customers, "cst_material_status")


def check_product_pk(products: DataFrame) -> DataFrame:
    return duplicate_keys(products, "prd_id", "row_count", flag_null=True)


def check_product_name_spaces(products: DataFrame) -> DataFrame:
    return untrimmed(products, ["prd_nm"], ["prd_nm"])


def check_product_cost(products: DataFrame) -> DataFrame:
    return products.where(F.col("prd_cost").isNull() | (F.col("prd_cost") < 0)).select("prd_cost")


def profile_product_line(products: DataFrame) -> DataFrame:
    return domain(products, "prd_line")


def check_product_date_order(products: DataFrame) -> DataFrame:
    return products.where(F.col("prd_end_dt") < F.col("prd_start_dt")).drop("dwh_create_date")


def check_raw_due_dates(raw_sales: DataFrame) -> DataFrame:
    """Raw due dates that are not plausible ``yyyymmdd`` values; 0 is shown as NULL."""
    due = F.col("sls_due_dt")
    bad = (due <= 0) | (F.length(due.cast("string")) != 8) | (due > RAW_DATE_MAX) | (due < RAW_DATE_MIN)
    return raw_sales.where(bad).select(F.nullif(due, F.lit(0)).alias("sls_due_dt"))


def check_sales_date_order(sales: DataFrame) -> DataFrame:
    order = F.col("sls_order_dt")
    return sales.where((order > F.col("sls_ship_dt")) | (order > F.col("sls_due_dt"))).drop("dwh_create_date")


def check_sales_amounts(sales: DataFrame) -> DataFrame:
    """Distinct (sales, quantity, price) triples that are inconsistent, missing or not positive."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    bad = (s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0)
           | (s.cast("bigint") != q.cast("bigint") * p.cast("bigint")))
    return sales.where(bad).select("sls_sales", "sls_quantity", "sls_price").distinct() \
        .orderBy(s.asc_nulls_first(), q.asc_nulls_first(), p.asc_nulls_first())


def check_birthdate_range(demographics: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    b = F.col("bdate")
    return demographics.where((b < F.lit(OLDEST_BIRTHDATE)) | (b > F.lit(as_of))).select("bdate").distinct()


def profile_gender(demographics: DataFrame) -> DataFrame:
    return domain(demographics, "gen")


def profile_country(locations: DataFrame) -> DataFrame:
    return domain(locations, "cntry").orderBy(F.col("cntry").asc_nulls_first())


def check_category_spaces(categories: DataFrame) -> DataFrame:
    return untrimmed(categories, ["cat", "subcat", "maintenance"], ["id", "cat", "subcat", "maintenance"])


def profile_maintenance(categories: DataFrame) -> DataFrame:
    return domain(categories, "maintenance")


# Raw cross-table checks ----------------------------------------------------

def check_unknown_categories(raw_products: DataFrame, raw_categories: DataFrame) -> DataFrame:
    """Raw product versions whose derived category id is not a known category."""
    derived = match_key(F.translate(F.substring("prd_key", 1, 5), "-", "_"))
    return left_unmatched(raw_products, derived, raw_categories, match_key("id"))


def check_unsold_products(raw_products: DataFrame, raw_sales: DataFrame) -> DataFrame:
    """Raw product versions whose product number appears in no raw sales line."""
    number = match_key(F.substring("prd_key", 7, 2147483647))
    return left_unmatched(raw_products, number, raw_sales, match_key("sls_prd_key"))


# Star-schema checks --------------------------------------------------------

def check_customer_key_unique(customers: DataFrame) -> DataFrame:
    return duplicate_keys(customers, "customer_key", "duplicate_count", flag_null=False)


def check_product_key_unique(products: DataFrame) -> DataFrame:
    return duplicate_keys(products, "product_key", "duplicate_count", flag_null=False)


def check_customer_id_unique_gold(customers: DataFrame) -> DataFrame:
    """Customer ids on several dimension rows (each would multiply its sales)."""
    return duplicate_keys(customers, "customer_id", "duplicate_count", flag_null=False)


def check_product_number_unique_gold(products: DataFrame) -> DataFrame:
    """Product numbers on several dimension rows (each would multiply its sales)."""
    return duplicate_keys(products, "product_number", "duplicate_count", flag_null=False)


def check_fact_orphans(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Fact lines without a customer or without a product, a NULL key included.

    The distinct keys of the fact are compared with the dimensions.  The few
    that are missing there then select the lines, so the lines themselves aren't shuffled.
    """
    marked = fact
    for key, dimension in (("customer_key", customers), ("product_key", products)):
        lost = materialize(left_unmatched(fact.where(F.col(key).isNotNull()).select(key).distinct(), F.col(key),
                                          dimension, F.col(key)))
        lost = lost.select(F.col(key).alias(f"_{key}"), F.lit(True).alias(f"_lost_{key}"))
        marked = left_lookup(marked, key, broadcast_if_small(lost), f"_{key}", [f"_lost_{key}"], unique=True)
    orphan = F.col("customer_key").isNull() | F.col("product_key").isNull() \
        | F.col("_lost_customer_key").isNotNull() | F.col("_lost_product_key").isNotNull()
    return marked.where(orphan).select(*fact.columns)
