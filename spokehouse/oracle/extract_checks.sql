-- uses: extract_fields
-- Per extract line: the first reason it is malformed, NULL when well-formed.
WITH typed AS (
    SELECT *, len(f) AS n,
           list_transform(f, lambda x: x = '' OR (regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS INTEGER) IS NOT NULL))
               AS is_int,
           list_transform(f, lambda x: x = '' OR (regexp_full_match(x, '-?[0-9]+') AND TRY_CAST(x AS BIGINT) IS NOT NULL))
               AS is_bigint,
           list_transform(f, lambda x: x = '' OR (regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                             AND try_strptime(x, '%Y-%m-%d') IS NOT NULL)) AS is_date,
           list_transform(f, lambda x: x = '' OR (regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                             AND try_strptime(x, '%Y-%m-%d') IS NOT NULL)
                                 OR (regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                     AND try_strptime(x, '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AS is_ts
    FROM extract_fields
)
SELECT file_name, line_no, line, table_name, f,
       CASE
         WHEN table_name = 'crm_cust_info' THEN
           CASE WHEN n <> 7 THEN 'wrong field count (expected 7, got ' || n || ')'
                WHEN NOT is_bigint[1] THEN 'bad bigint in cst_id'
                WHEN NOT is_date[7] THEN 'bad date in cst_create_date' END
         WHEN table_name = 'crm_prd_info' THEN
           CASE WHEN n <> 7 THEN 'wrong field count (expected 7, got ' || n || ')'
                WHEN NOT is_bigint[1] THEN 'bad bigint in prd_id'
                WHEN NOT is_int[4] THEN 'bad int in prd_cost'
                WHEN NOT is_ts[6] THEN 'bad timestamp_ntz in prd_start_dt'
                WHEN NOT is_ts[7] THEN 'bad timestamp_ntz in prd_end_dt' END
         WHEN table_name = 'crm_sales_details' THEN
           CASE WHEN n <> 9 THEN 'wrong field count (expected 9, got ' || n || ')'
                WHEN NOT is_bigint[3] THEN 'bad bigint in sls_cust_id'
                WHEN NOT is_int[4] THEN 'bad int in sls_order_dt'
                WHEN NOT is_int[5] THEN 'bad int in sls_ship_dt'
                WHEN NOT is_int[6] THEN 'bad int in sls_due_dt'
                WHEN NOT is_int[7] THEN 'bad int in sls_sales'
                WHEN NOT is_int[8] THEN 'bad int in sls_quantity'
                WHEN NOT is_int[9] THEN 'bad int in sls_price' END
         WHEN table_name = 'erp_cust_az12' THEN
           CASE WHEN n <> 3 THEN 'wrong field count (expected 3, got ' || n || ')'
                WHEN NOT is_date[2] THEN 'bad date in bdate' END
         WHEN table_name = 'erp_loc_a101' THEN
           CASE WHEN n <> 2 THEN 'wrong field count (expected 2, got ' || n || ')' END
         WHEN table_name = 'erp_px_cat_g1v2' THEN
           CASE WHEN n <> 4 THEN 'wrong field count (expected 4, got ' || n || ')' END
       END AS reason
FROM typed
