"""Reconciliations between layers and sources of one load.

Each result is a handful of global or per-source aggregates, computed in one
pass over the tables it reconciles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions import match_key, parse_yyyymmdd
from spokehouse.plans.silver import repaired_price, repaired_sales

REPAIRED_DATE_COLUMNS = ["sls_order_dt", "sls_ship_dt", "sls_due_dt"]


def layer_totals(layer: str, table: str, df: DataFrame, sales_column: str) -> DataFrame:
    """One row: the table's row count and the sum of its sales column."""
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.sum(sales_column).cast("bigint").alias("sales_total")) \
        .select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count", "sales_total")


def union_all(parts: list[DataFrame]) -> DataFrame:
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def reconcile_layers(raw_sales: DataFrame, silver_sales: DataFrame, fact: DataFrame,
                     customer_report: DataFrame, product_report: DataFrame) -> DataFrame:
    """Row counts and sales totals of the sales data in every layer.

    Expected: silver rows equal raw rows; fact rows are at least silver rows
    (equal when dimension keys are unique); both report totals equal the
    dated fact total.
    """
    return union_all([
        layer_totals("bronze", "crm_sales_details", raw_sales, "sls_sales"),
        layer_totals("silver", "crm_sales_details", silver_sales, "sls_sales"),
        layer_totals("gold", "fact_sales", fact, "sales_amount"),
        layer_totals("report", "report_customers", customer_report, "total_sales"),
        layer_totals("report", "report_products", product_report, "total_sales"),
    ])


def sales_repair_counts(raw_sales: DataFrame) -> DataFrame:
    """Per repaired sales column: raw lines the cleansing changed and lines left NULL.

    The cleansing rules are column expressions over the raw columns, so raw
    and cleansed values are compared in the same row of one scan, without a
    join.  A date counts as changed when it could not be parsed; a parsed
    date is the raw value in another type.
    """
    flags = []
    for c in REPAIRED_DATE_COLUMNS:
        cleansed = parse_yyyymmdd(c)
        flags += [(cleansed.isNull() & F.col(c).isNotNull()), cleansed.isNull()]
    for c, cleansed in (("sls_sales", repaired_sales()), ("sls_price", repaired_price())):
        flags += [~cleansed.eqNullSafe(F.col(c)), cleansed.isNull()]
    sums = raw_sales.agg(*[F.count(F.when(flag, 1)).alias(f"_f{i}") for i, flag in enumerate(flags)])
    names = REPAIRED_DATE_COLUMNS + ["sls_sales", "sls_price"]
    args = ", ".join(f"'{name}', _f{2 * i}, _f{2 * i + 1}" for i, name in enumerate(names))
    return sums.selectExpr(f"stack({len(names)}, {args}) as (column_name, changed_lines, null_after)")


def customer_source_coverage(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """How ERP demographics and locations match cleansed CRM customers.

    Per source: customers with at least one matching id, customers without,
    source rows matching no customer, and ids repeated in the source.  Both
    sides are first reduced to one row per key with its row count, then
    full-outer-joined on the key (NULL keys match nothing) and summed.
    """
    crm = customers.groupBy(match_key("cst_key").alias("_key")).agg(F.count(F.lit(1)).alias("_customers"))
    parts = []
    for name, source in (("erp_cust_az12", demographics), ("erp_loc_a101", locations)):
        src = source.groupBy(match_key("cid").alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
        both = crm.join(src, "_key", "full_outer")
        in_crm, in_src = F.col("_customers").isNotNull(), F.col("_rows").isNotNull()
        parts.append(both.agg(
            F.coalesce(F.sum(F.when(in_crm & in_src, F.col("_customers"))), F.lit(0)).alias("matched_customers"),
            F.coalesce(F.sum(F.when(~in_src, F.col("_customers"))), F.lit(0)).alias("unmatched_customers"),
            F.coalesce(F.sum(F.when(~in_crm, F.col("_rows"))), F.lit(0)).alias("orphan_source_rows"),
            F.count(F.when(F.col("_key").isNotNull() & (F.col("_rows") > 1), 1)).alias("repeated_source_ids"),
        ).select(F.lit(name).alias("source"),
                 *[F.col(c).cast("bigint").alias(c) for c in
                   ("matched_customers", "unmatched_customers", "orphan_source_rows", "repeated_source_ids")]))
    return union_all(parts)
