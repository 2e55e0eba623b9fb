-- uses: cleansed_sales, cleansed_products
WITH lines AS (
    SELECT upper(rtrim(sls_prd_key, ' ')) AS number, sls_sales AS amount, sls_quantity AS units,
           CASE WHEN sls_sales IS NOT NULL AND sls_quantity IS NOT NULL THEN (
               SELECT arg_max(prd_cost, (prd_start_dt, prd_cost)) FROM cleansed_products p
               WHERE upper(rtrim(p.prd_key, ' ')) = upper(rtrim(s.sls_prd_key, ' ')) AND p.prd_start_dt <= s.sls_order_dt
           ) END AS cost
    FROM cleansed_sales s
), totals AS (
    SELECT number, coalesce(sum(amount) FILTER (cost IS NOT NULL), 0) AS sales,
           coalesce(sum(CAST(units AS BIGINT) * cost), 0) AS costs, count(*) FILTER (cost IS NULL) AS uncosted
    FROM lines GROUP BY number
)
SELECT number AS product_number, sales AS total_sales, costs AS total_cost, sales - costs AS profit,
       CAST(100 * (sales - costs) AS DOUBLE) / nullif(sales, 0) AS margin_pct, uncosted AS uncosted_lines
FROM totals
