"""All data-quality checks of one load, and their summary."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.plans import quality
from spokehouse.plans.reconcile import union_all
from spokehouse.plans.silver import SilverTables
from spokehouse.sources import RawTables

CHECK_NAMES = [
    "check_customer_pk", "check_customer_key_spaces", "check_product_pk", "check_product_name_spaces",
    "check_product_cost", "check_product_date_order", "check_raw_due_dates", "check_sales_date_order",
    "check_sales_amounts", "check_birthdate_range", "check_category_spaces", "check_unknown_categories",
    "check_unsold_products", "check_customer_key_unique", "check_product_key_unique", "check_fact_orphans",
    "check_customer_id_unique_gold", "check_product_number_unique_gold",
]


def table_checks(raw: RawTables, silver: SilverTables, as_of: date) -> dict[str, DataFrame]:
    """The checks that read one raw or cleansed table each."""
    return {
        "check_customer_pk": quality.check_customer_pk(silver.crm_cust_info),
        "check_customer_key_spaces": quality.check_customer_key_spaces(silver.crm_cust_info),
        "check_product_pk": quality.check_product_pk(silver.crm_prd_info),
        "check_product_name_spaces": quality.check_product_name_spaces(silver.crm_prd_info),
        "check_product_cost": quality.check_product_cost(silver.crm_prd_info),
        "check_product_date_order": quality.check_product_date_order(silver.crm_prd_info),
        "check_raw_due_dates": quality.check_raw_due_dates(raw.crm_sales_details),
        "check_sales_date_order": quality.check_sales_date_order(silver.crm_sales_details),
        "check_sales_amounts": quality.check_sales_amounts(silver.crm_sales_details),
        "check_birthdate_range": quality.check_birthdate_range(silver.erp_cust_az12, as_of),
        "check_category_spaces": quality.check_category_spaces(silver.erp_px_cat_g1v2),
    }


def run_checks(load) -> dict[str, DataFrame]:
    """Every check on the raw tables of ``load`` and the layers built from them."""
    raw, silver, gold = load.raw, load.silver, load.gold
    return table_checks(raw, silver, load.as_of) | {
        "check_unknown_categories": quality.check_unknown_categories(raw.crm_prd_info, raw.erp_px_cat_g1v2),
        "check_unsold_products": quality.check_unsold_products(raw.crm_prd_info, raw.crm_sales_details),
        "check_customer_key_unique": quality.check_customer_key_unique(gold.dim_customers),
        "check_product_key_unique": quality.check_product_key_unique(gold.dim_products),
        "check_fact_orphans": quality.check_fact_orphans(gold.fact_sales, gold.dim_customers, gold.dim_products),
        "check_customer_id_unique_gold": quality.check_customer_id_unique_gold(gold.dim_customers),
        "check_product_number_unique_gold": quality.check_product_number_unique_gold(gold.dim_products),
    }


def summarize(checks: dict[str, DataFrame]) -> DataFrame:
    """One row per check with its number of offending rows (0 when clean).

    All counts run as one Spark job: a union of global aggregates, one per
    check, each of which always yields exactly one row.
    """
    return union_all([
        df.agg(F.count(F.lit(1)).alias("offending_rows"))
        .select(F.lit(name).alias("check_name"), "offending_rows")
        for name, df in checks.items()
    ])
