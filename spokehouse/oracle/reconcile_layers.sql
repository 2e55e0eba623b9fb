-- uses: cleansed_sales, fact_sales, report_customers, report_products
-- Row counts and sales totals of the sales data in every layer.
SELECT 'bronze' AS layer, 'crm_sales_details' AS table_name, count(*) AS row_count,
       CAST(sum(sls_sales) AS BIGINT) AS sales_total FROM crm_sales_details
UNION ALL
SELECT 'silver', 'crm_sales_details', count(*), CAST(sum(sls_sales) AS BIGINT) FROM cleansed_sales
UNION ALL
SELECT 'gold', 'fact_sales', count(*), CAST(sum(sales_amount) AS BIGINT) FROM fact_sales
UNION ALL
SELECT 'report', 'report_customers', count(*), CAST(sum(total_sales) AS BIGINT) FROM report_customers
UNION ALL
SELECT 'report', 'report_products', count(*), CAST(sum(total_sales) AS BIGINT) FROM report_products
