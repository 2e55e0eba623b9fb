-- uses: cleansed_sales
-- Sales cleansing as the original script behaves: product keys cut to seven characters.
SELECT sls_ord_num, substring(sls_prd_key, 1, 7) AS sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt,
       sls_due_dt, sls_sales, sls_quantity, sls_price
FROM cleansed_sales
