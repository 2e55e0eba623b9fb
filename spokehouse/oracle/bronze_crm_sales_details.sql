-- uses: extract_fields, extract_checks
-- Raw sales lines from the well-formed lines of the sales extract files.
SELECT nullif(f[1], '') AS sls_ord_num, nullif(f[2], '') AS sls_prd_key, CAST(nullif(f[3], '') AS BIGINT) AS sls_cust_id,
       CAST(nullif(f[4], '') AS INTEGER) AS sls_order_dt, CAST(nullif(f[5], '') AS INTEGER) AS sls_ship_dt,
       CAST(nullif(f[6], '') AS INTEGER) AS sls_due_dt, CAST(nullif(f[7], '') AS INTEGER) AS sls_sales,
       CAST(nullif(f[8], '') AS INTEGER) AS sls_quantity, CAST(nullif(f[9], '') AS INTEGER) AS sls_price
FROM extract_checks WHERE table_name = 'crm_sales_details' AND reason IS NULL
