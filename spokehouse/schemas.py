"""Declared schemas of the raw, cleansed and star-schema tables.

Schemas are fixed, never inferred.  Every column is nullable: the source
systems declare no keys and the cleansing keeps NULLs where it cannot repair.
"""

from pyspark.sql import types as T

# Raw layer: one table per extract file, columns in file order.
BRONZE_DDL = {
    "crm_cust_info": "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
                     "cst_material_status string, cst_gndr string, cst_create_date date",
    "crm_prd_info": "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
                    "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz",
    "crm_sales_details": "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
                         "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int",
    "erp_cust_az12": "cid string, bdate date, gen string",
    "erp_loc_a101": "cid string, cntry string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string",
}

# Extract file of each raw table, relative to a delivery folder.
EXTRACT_FILES = {
    "crm_cust_info": "source_crm/cust_info.csv",
    "crm_prd_info": "source_crm/prd_info.csv",
    "crm_sales_details": "source_crm/sales_details.csv",
    "erp_cust_az12": "source_erp/cust_az12.csv",
    "erp_loc_a101": "source_erp/loc_a101.csv",
    "erp_px_cat_g1v2": "source_erp/px_cat_g1v2.csv",
}

RAW_TABLES = tuple(BRONZE_DDL)

# Cleansed layer.  Every table ends with the load time.
SILVER_DDL = {
    "crm_cust_info": BRONZE_DDL["crm_cust_info"] + ", dwh_create_date timestamp_ntz",
    "crm_prd_info": "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, "
                    "prd_line string, prd_start_dt date, prd_end_dt date, dwh_create_date timestamp_ntz",
    "crm_sales_details": "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
                         "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, "
                         "dwh_create_date timestamp_ntz",
    "erp_cust_az12": BRONZE_DDL["erp_cust_az12"] + ", dwh_create_date timestamp_ntz",
    "erp_loc_a101": BRONZE_DDL["erp_loc_a101"] + ", dwh_create_date timestamp_ntz",
    "erp_px_cat_g1v2": BRONZE_DDL["erp_px_cat_g1v2"] + ", dwh_create_date timestamp_ntz",
}

GOLD_DDL = {
    "dim_customers": "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
                     "last_name string, country string, marital_status string, gender string, "
                     "birthdate date, create_date date",
    "dim_products": "product_key bigint, product_id bigint, product_number string, product_name string, "
                    "category_id string, category string, subcategory string, maintenance string, cost int, "
                    "product_line string, start_date date",
    "fact_sales": "order_number string, product_key bigint, customer_key bigint, order_date date, "
                  "shipping_date date, due_date date, sales_amount int, quantity int, price int",
}

AUDIT_DDL = "layer string, table_name string, status string, row_count bigint"


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(), "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(), "double": T.DoubleType(),
}


def columns_of(ddl: str) -> list[tuple[str, str]]:
    """The (name, type) pairs of a column list such as ``"a bigint, b string"``."""
    return [tuple(part.split()) for part in ddl.split(",")]


def column_names(ddl: str) -> list[str]:
    return [name for name, _ in columns_of(ddl)]


def struct_of(ddl: str) -> T.StructType:
    """The StructType of a column list; every field is nullable."""
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in columns_of(ddl)])
