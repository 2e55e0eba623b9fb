"""Cleansing jobs: raw (bronze) tables to cleansed (silver) tables.

Only the customer job changes the row count (one record per customer id);
the product job rebuilds validity ranges with one window over the raw product
key; the other jobs are narrow projections with no shuffle.  Every cleansed
row carries the load time ``dwh_create_date``, the same literal for all rows
of one load.

``as_written=True`` reproduces the original load script's behaviour where it
differs from its evident intent: customer marital status and gender end up in
each other's columns, sales product keys are cut to seven characters and ERP
gender spells male in capitals.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse import DEFAULT_AS_OF
from spokehouse.functions import (
    CRM_GENDER_CODES,
    ERP_GENDER_CODES,
    MARITAL_STATUS_CODES,
    PRODUCT_LINE_CODES,
    decode,
    parse_yyyymmdd,
    standardize_country,
    strip_spaces,
    truncating_div,
)
from spokehouse.functions.codes import ERP_GENDER_CODES_AS_WRITTEN
from spokehouse.operators import add_validity_end, newest_per_key
from spokehouse.sources import RawTables

CUSTOMER_TIEBREAK = ["cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr"]
PRODUCT_TIEBREAK = ["prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]
SALES_KEY_LENGTH_AS_WRITTEN = 7
_TO_END = 2147483647


def load_time_literal(loaded_at: datetime | None = None) -> Column:
    """The load time as a ``timestamp_ntz`` literal (wall clock, no time zone)."""
    moment = loaded_at or datetime.now()
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz").alias("dwh_create_date")


def silver_crm_cust_info(bronze: DataFrame, loaded_at: datetime | None = None,
                         as_written: bool = False, keep_rank: bool = False,
                         within: tuple[str, ...] = ()) -> DataFrame:
    """Newest record per customer id, names trimmed, codes decoded.

    Rows without an id are dropped.  The latest create date wins, NULL dates
    losing; ties go to the first row in ascending order of the raw key,
    names and codes (NULLs first), so repeated rows collapse to one.
    ``keep_rank`` keeps the winner's raw sort struct (``_rank``) for merging
    later deliveries by the same rule.  ``within`` names extra input columns:
    each of their values gets its own newest record, and they are kept.
    """
    newest = newest_per_key(bronze.where(F.col("cst_id").isNotNull()), ["cst_id", *within], "cst_create_date",
                            CUSTOMER_TIEBREAK, keep_rank=keep_rank)
    marital = decode("cst_material_status", MARITAL_STATUS_CODES)
    gender = decode("cst_gndr", CRM_GENDER_CODES)
    if as_written:
        marital, gender = gender, marital
    return newest.select(
        "cst_id",
        "cst_key",
        strip_spaces("cst_firstname").alias("cst_firstname"),
        strip_spaces("cst_lastname").alias("cst_lastname"),
        marital.alias("cst_material_status"),
        gender.alias("cst_gndr"),
        "cst_create_date",
        load_time_literal(loaded_at),
        *(["_rank"] if keep_rank else []),
        *within,
    )


def silver_crm_prd_info(bronze: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Every product version with category id split off, cost defaulted, line
    decoded and validity rebuilt: a version ends the day before the next
    version of the same raw key starts."""
    with_end = add_validity_end(bronze, "prd_key", "prd_start_dt", PRODUCT_TIEBREAK, "_end")
    return with_end.select(
        "prd_id",
        F.translate(F.substring("prd_key", 1, 5), "-", "_").alias("cat_id"),
        F.substring("prd_key", 7, _TO_END).alias("prd_key"),
        "prd_nm",
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        decode("prd_line", PRODUCT_LINE_CODES).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.col("_end").alias("prd_end_dt"),
        load_time_literal(loaded_at),
    )


def repaired_sales() -> Column:
    """Sales amount: quantity x |price| when the raw amount is missing, not
    positive or inconsistent; a comparison with NULL keeps the raw amount."""
    sales, qty, price = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    expected = qty.cast("bigint") * F.abs(price.cast("bigint"))
    return F.when(sales.isNull() | (sales <= 0) | (sales.cast("bigint") != expected), expected) \
        .otherwise(sales).cast("int")


def repaired_price() -> Column:
    """Unit price: raw sales / quantity (truncated) when the raw price is
    missing or not positive.  Reads the raw sales amount, not the repaired one."""
    price = F.col("sls_price")
    return F.when(price.isNull() | (price <= 0), truncating_div("sls_sales", "sls_quantity")) \
        .otherwise(price).cast("int")


def silver_crm_sales_details(bronze: DataFrame, loaded_at: datetime | None = None,
                             as_written: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Every sales line with real dates and repaired amounts (one narrow projection).

    ``carry`` names extra input columns passed through after the table's columns.
    """
    key = F.col("sls_prd_key")
    if as_written:
        key = F.substring(key, 1, SALES_KEY_LENGTH_AS_WRITTEN)
    return bronze.select(
        "sls_ord_num",
        key.alias("sls_prd_key"),
        "sls_cust_id",
        parse_yyyymmdd("sls_order_dt").alias("sls_order_dt"),
        parse_yyyymmdd("sls_ship_dt").alias("sls_ship_dt"),
        parse_yyyymmdd("sls_due_dt").alias("sls_due_dt"),
        repaired_sales().alias("sls_sales"),
        "sls_quantity",
        repaired_price().alias("sls_price"),
        load_time_literal(loaded_at),
        *carry,
    )


def silver_erp_cust_az12(bronze: DataFrame, loaded_at: datetime | None = None, as_of: date = DEFAULT_AS_OF,
                         as_written: bool = False) -> DataFrame:
    """ERP demographics: one ``NAS`` prefix removed from the id, future birth
    dates blanked, gender decoded.  No deduplication."""
    cid = F.col("cid")
    codes = ERP_GENDER_CODES_AS_WRITTEN if as_written else ERP_GENDER_CODES
    return bronze.select(
        F.when(F.upper(cid).startswith("NAS"), F.substring(cid, 4, _TO_END)).otherwise(cid).alias("cid"),
        F.when(F.col("bdate") <= F.lit(as_of), F.col("bdate")).alias("bdate"),
        decode("gen", codes).alias("gen"),
        load_time_literal(loaded_at),
    )


def silver_erp_loc_a101(bronze: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """ERP locations: dashes removed from the id, countries standardised."""
    return bronze.select(
        F.translate("cid", "-", "").alias("cid"),
        standardize_country("cntry").alias("cntry"),
        load_time_literal(loaded_at),
    )


def silver_erp_px_cat_g1v2(bronze: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """ERP categories, copied unchanged."""
    return bronze.select("id", "cat", "subcat", "maintenance", load_time_literal(loaded_at))


@dataclass(frozen=True)
class SilverTables:
    """The six cleansed tables of one load."""

    crm_cust_info: DataFrame
    crm_prd_info: DataFrame
    crm_sales_details: DataFrame
    erp_cust_az12: DataFrame
    erp_loc_a101: DataFrame
    erp_px_cat_g1v2: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.__dataclass_fields__}


def build_silver(raw: RawTables, as_of: date = DEFAULT_AS_OF, loaded_at: datetime | None = None,
                 as_written: bool = False) -> SilverTables:
    """All six cleansing jobs of one load, sharing one load time."""
    loaded_at = loaded_at or datetime.now()
    return SilverTables(
        crm_cust_info=silver_crm_cust_info(raw.crm_cust_info, loaded_at, as_written),
        crm_prd_info=silver_crm_prd_info(raw.crm_prd_info, loaded_at),
        crm_sales_details=silver_crm_sales_details(raw.crm_sales_details, loaded_at, as_written),
        erp_cust_az12=silver_erp_cust_az12(raw.erp_cust_az12, loaded_at, as_of, as_written),
        erp_loc_a101=silver_erp_loc_a101(raw.erp_loc_a101, loaded_at),
        erp_px_cat_g1v2=silver_erp_px_cat_g1v2(raw.erp_px_cat_g1v2, loaded_at),
    )
