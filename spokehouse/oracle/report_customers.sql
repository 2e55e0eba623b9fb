-- uses: fact_sales, dim_customers
-- Dated sales per customer, with who the customer is, as of 2025-06-30.
WITH totals AS (
    SELECT customer_key, max(order_date) AS last_order_date,
           count(DISTINCT order_number) AS total_orders, count(DISTINCT product_key) AS total_products,
           CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
           CAST(date_diff('month', min(order_date), max(order_date)) AS INTEGER) AS lifespan
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY customer_key
),
customers AS (
    SELECT customer_key, customer_number, concat(first_name, ' ', last_name) AS customer_name,
           CAST(2025 - year(birthdate) AS INTEGER) AS age
    FROM dim_customers
)
SELECT totals.customer_key, customers.customer_number, coalesce(customers.customer_name, ' ') AS customer_name,
       customers.age,
       CASE WHEN customers.age < 20 THEN 'Under 20'
            WHEN customers.age BETWEEN 20 AND 29 THEN '20-29'
            WHEN customers.age BETWEEN 30 AND 39 THEN '30-39'
            WHEN customers.age BETWEEN 40 AND 49 THEN '40-49'
            ELSE '50 and above' END AS age_group,
       CASE WHEN totals.lifespan >= 12 AND totals.total_sales > 5000 THEN 'VIP'
            WHEN totals.lifespan >= 12 AND totals.total_sales <= 5000 THEN 'Regular'
            ELSE 'NEW' END AS customer_segment,
       totals.last_order_date,
       CAST(date_diff('month', totals.last_order_date, DATE '2025-06-30') AS INTEGER) AS recency,
       totals.total_orders, totals.total_sales, totals.total_quantity,
       totals.total_products, totals.lifespan,
       CAST(CASE WHEN totals.total_sales = 0 THEN 0
                 ELSE totals.total_sales // nullif(totals.total_orders, 0) END AS BIGINT) AS avg_order_value,
       CAST(CASE WHEN totals.lifespan = 0 THEN totals.total_sales
                 ELSE totals.total_sales // totals.lifespan END AS BIGINT) AS avg_monthly_spend
FROM totals
LEFT JOIN customers ON customers.customer_key = totals.customer_key
