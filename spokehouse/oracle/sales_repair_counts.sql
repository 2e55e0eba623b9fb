-- Per repaired sales column: raw lines the cleansing changed and lines left NULL.
WITH paired AS (
    SELECT r.sls_order_dt AS raw_order, r.sls_ship_dt AS raw_ship, r.sls_due_dt AS raw_due,
           r.sls_sales AS raw_sales, r.sls_price AS raw_price,
           CASE WHEN r.sls_order_dt <> 0 AND length(CAST(r.sls_order_dt AS VARCHAR)) = 8
                THEN CAST(try_strptime(CAST(r.sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS order_dt,
           CASE WHEN r.sls_ship_dt <> 0 AND length(CAST(r.sls_ship_dt AS VARCHAR)) = 8
                THEN CAST(try_strptime(CAST(r.sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS ship_dt,
           CASE WHEN r.sls_due_dt <> 0 AND length(CAST(r.sls_due_dt AS VARCHAR)) = 8
                THEN CAST(try_strptime(CAST(r.sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS due_dt,
           CASE WHEN r.sls_sales IS NULL OR r.sls_sales <= 0
                     OR r.sls_sales <> CAST(r.sls_quantity AS BIGINT) * abs(CAST(r.sls_price AS BIGINT))
                THEN CAST(r.sls_quantity AS BIGINT) * abs(CAST(r.sls_price AS BIGINT))
                ELSE r.sls_sales END AS sales,
           CASE WHEN r.sls_price IS NULL OR r.sls_price <= 0
                THEN CAST(r.sls_sales AS BIGINT) // nullif(CAST(r.sls_quantity AS BIGINT), 0)
                ELSE r.sls_price END AS price
    FROM crm_sales_details r
)
SELECT 'sls_order_dt' AS column_name, count(*) FILTER (WHERE order_dt IS NULL AND raw_order IS NOT NULL) AS changed_lines,
       count(*) FILTER (WHERE order_dt IS NULL) AS null_after FROM paired
UNION ALL
SELECT 'sls_ship_dt', count(*) FILTER (WHERE ship_dt IS NULL AND raw_ship IS NOT NULL),
       count(*) FILTER (WHERE ship_dt IS NULL) FROM paired
UNION ALL
SELECT 'sls_due_dt', count(*) FILTER (WHERE due_dt IS NULL AND raw_due IS NOT NULL),
       count(*) FILTER (WHERE due_dt IS NULL) FROM paired
UNION ALL
SELECT 'sls_sales', count(*) FILTER (WHERE sales IS DISTINCT FROM raw_sales),
       count(*) FILTER (WHERE sales IS NULL) FROM paired
UNION ALL
SELECT 'sls_price', count(*) FILTER (WHERE price IS DISTINCT FROM raw_price),
       count(*) FILTER (WHERE price IS NULL) FROM paired
