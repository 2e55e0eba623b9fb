-- Raw sales lines with their three integer dates parsed.
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       CASE WHEN sls_order_dt <> 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8
            THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
       CASE WHEN sls_ship_dt <> 0 AND length(CAST(sls_ship_dt AS VARCHAR)) = 8
            THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
       CASE WHEN sls_due_dt <> 0 AND length(CAST(sls_due_dt AS VARCHAR)) = 8
            THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
       sls_sales, sls_quantity, sls_price
FROM crm_sales_details
