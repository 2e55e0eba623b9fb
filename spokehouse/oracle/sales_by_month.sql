-- uses: fact_sales
-- Monthly sales, customers and quantity with the running total inside each year.
SELECT order_month, total_sales, total_customers, total_quantity,
       CAST(sum(total_sales) OVER (PARTITION BY year(order_month) ORDER BY order_month
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total_sales
FROM (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month,
           CAST(sum(sales_amount) AS BIGINT) AS total_sales,
           count(DISTINCT customer_key) AS total_customers,
           CAST(sum(quantity) AS BIGINT) AS total_quantity
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY 1
) monthly
