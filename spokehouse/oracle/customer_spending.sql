-- uses: fact_sales, dim_customers
-- Per-customer spending over all lines, dated or not.
SELECT c.customer_key,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_spending,
       min(f.order_date) AS first_order,
       max(f.order_date) AS last_order,
       CAST((year(max(f.order_date)) - year(min(f.order_date))) * 12
            + month(max(f.order_date)) - month(min(f.order_date)) AS INTEGER) AS lifespan
FROM fact_sales f
LEFT JOIN dim_customers c ON c.customer_key = f.customer_key
GROUP BY c.customer_key
