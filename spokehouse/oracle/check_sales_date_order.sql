-- uses: cleansed_sales
-- Sales lines ordered after their ship or due date.
SELECT * FROM cleansed_sales WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
