-- uses: check_customer_pk, check_customer_key_spaces, check_product_pk, check_product_name_spaces, check_product_cost, check_product_date_order, check_raw_due_dates, check_sales_date_order, check_sales_amounts, check_birthdate_range, check_category_spaces, check_unknown_categories, check_unsold_products, check_customer_key_unique, check_product_key_unique, check_fact_orphans, check_customer_id_unique_gold, check_product_number_unique_gold
-- Offending row count of every data-quality check.
SELECT 'check_customer_pk' AS check_name, count(*) AS offending_rows FROM check_customer_pk
UNION ALL
SELECT 'check_customer_key_spaces' AS check_name, count(*) AS offending_rows FROM check_customer_key_spaces
UNION ALL
SELECT 'check_product_pk' AS check_name, count(*) AS offending_rows FROM check_product_pk
UNION ALL
SELECT 'check_product_name_spaces' AS check_name, count(*) AS offending_rows FROM check_product_name_spaces
UNION ALL
SELECT 'check_product_cost' AS check_name, count(*) AS offending_rows FROM check_product_cost
UNION ALL
SELECT 'check_product_date_order' AS check_name, count(*) AS offending_rows FROM check_product_date_order
UNION ALL
SELECT 'check_raw_due_dates' AS check_name, count(*) AS offending_rows FROM check_raw_due_dates
UNION ALL
SELECT 'check_sales_date_order' AS check_name, count(*) AS offending_rows FROM check_sales_date_order
UNION ALL
SELECT 'check_sales_amounts' AS check_name, count(*) AS offending_rows FROM check_sales_amounts
UNION ALL
SELECT 'check_birthdate_range' AS check_name, count(*) AS offending_rows FROM check_birthdate_range
UNION ALL
SELECT 'check_category_spaces' AS check_name, count(*) AS offending_rows FROM check_category_spaces
UNION ALL
SELECT 'check_unknown_categories' AS check_name, count(*) AS offending_rows FROM check_unknown_categories
UNION ALL
SELECT 'check_unsold_products' AS check_name, count(*) AS offending_rows FROM check_unsold_products
UNION ALL
SELECT 'check_customer_key_unique' AS check_name, count(*) AS offending_rows FROM check_customer_key_unique
UNION ALL
SELECT 'check_product_key_unique' AS check_name, count(*) AS offending_rows FROM check_product_key_unique
UNION ALL
SELECT 'check_fact_orphans' AS check_name, count(*) AS offending_rows FROM check_fact_orphans
UNION ALL
SELECT 'check_customer_id_unique_gold' AS check_name, count(*) AS offending_rows FROM check_customer_id_unique_gold
UNION ALL
SELECT 'check_product_number_unique_gold' AS check_name, count(*) AS offending_rows FROM check_product_number_unique_gold
