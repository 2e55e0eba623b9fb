-- uses: fact_sales, dim_products
-- Sales per category and its percentage of all dated sales.
SELECT category, total_sales,
       round(CAST(total_sales AS DOUBLE) * 100 / sum(total_sales) OVER (), 2) AS percentage_of_total
FROM (
    SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales
    FROM fact_sales f
    LEFT JOIN dim_products p ON p.product_key = f.product_key
    WHERE f.order_date IS NOT NULL
    GROUP BY p.category
) per_category
