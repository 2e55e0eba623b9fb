-- uses: dim_customers, fact_sales
WITH sold AS (
    SELECT c.country, count(DISTINCT upper(rtrim(f.order_number, ' '))) AS orders, sum(f.sales_amount) AS sales
    FROM fact_sales f LEFT JOIN dim_customers c USING (customer_key)
    WHERE f.order_date IS NOT NULL GROUP BY c.country
), people AS (SELECT country, count(DISTINCT customer_id) AS customers FROM dim_customers GROUP BY country)
SELECT coalesce(p.country, s.country) AS country, coalesce(customers, 0) AS total_customers,
       coalesce(orders, 0) AS total_orders, sales AS total_sales
FROM people p FULL JOIN sold s ON p.country IS NOT DISTINCT FROM s.country
