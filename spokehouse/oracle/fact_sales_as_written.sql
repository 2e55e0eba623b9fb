-- uses: cleansed_sales_as_written, dim_products, dim_customers_as_written
-- Sales fact as the original scripts build it (keys cut to seven characters).
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
       s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
       s.sls_quantity AS quantity, s.sls_price AS price
FROM cleansed_sales_as_written s
LEFT JOIN dim_products p ON upper(rtrim(s.sls_prd_key)) = upper(rtrim(p.product_number))
LEFT JOIN dim_customers_as_written c ON s.sls_cust_id = c.customer_id
