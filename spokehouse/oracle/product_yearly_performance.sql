-- uses: fact_sales, dim_products
-- Yearly sales per product against its average and the previous year.
WITH yearly AS (
    SELECT f.product_key, p.product_name, CAST(year(f.order_date) AS INTEGER) AS order_year,
           CAST(sum(f.sales_amount) AS BIGINT) AS current_sales
    FROM fact_sales f
    LEFT JOIN dim_products p ON p.product_key = f.product_key
    WHERE f.order_date IS NOT NULL AND f.product_key IS NOT NULL
    GROUP BY f.product_key, p.product_name, year(f.order_date)
), scored AS (
    SELECT *, avg(current_sales) OVER (PARTITION BY product_key) AS avg_sales,
           lag(current_sales) OVER (PARTITION BY product_key ORDER BY order_year) AS prior_year_sales
    FROM yearly
)
SELECT product_key, product_name, order_year, current_sales, avg_sales,
       current_sales - avg_sales AS diff_avg,
       CASE WHEN current_sales - avg_sales > 0 THEN 'Above Avg' WHEN current_sales - avg_sales < 0 THEN 'Below Avg'
            ELSE 'Avg' END AS avg_change,
       prior_year_sales,
       current_sales - prior_year_sales AS diff_prior,
       CASE WHEN current_sales - prior_year_sales > 0 THEN 'Increase'
            WHEN current_sales - prior_year_sales < 0 THEN 'Decrease'
            WHEN current_sales - prior_year_sales = 0 THEN 'No Change' END AS prior_change
FROM scored
