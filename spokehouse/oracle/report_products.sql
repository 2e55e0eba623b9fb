-- uses: fact_sales, dim_products
-- Dated sales per product, with what the product is, as of 2025-06-30.
WITH totals AS (
    SELECT product_key, max(order_date) AS last_sale_date,
           CAST(date_diff('month', min(order_date), max(order_date)) AS INTEGER) AS lifespans,
           count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS total_customers,
           CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
           avg(CAST(sales_amount AS DOUBLE) / nullif(quantity, 0)) AS mean_price
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY product_key
)
SELECT totals.product_key, dim_products.product_name, dim_products.category, dim_products.subcategory,
       dim_products.cost, totals.last_sale_date,
       CAST(date_diff('month', totals.last_sale_date, DATE '2025-06-30') AS INTEGER) AS recency_in_months,
       CASE WHEN totals.total_sales > 50000 THEN 'High-Performer'
            WHEN totals.total_sales >= 10000 THEN 'MID-Range'
            ELSE 'Low-Performer' END AS product_segment,
       totals.lifespans, totals.total_orders, totals.total_sales, totals.total_quantity_sold, totals.total_customers,
       -- rounded twice so that means just below a tie count as one
       round(round(totals.mean_price, 9), 1) AS avg_selling_price,
       CAST(CASE WHEN totals.total_orders = 0 THEN 0
                 ELSE totals.total_sales // totals.total_orders END AS BIGINT) AS avg_order_revenue,
       CAST(CASE WHEN totals.lifespans = 0 THEN totals.total_sales
                 ELSE totals.total_sales // totals.lifespans END AS BIGINT) AS avg_monthly_revenue
FROM totals
LEFT JOIN dim_products ON dim_products.product_key = totals.product_key
