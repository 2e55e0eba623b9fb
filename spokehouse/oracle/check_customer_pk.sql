-- uses: cleansed_customers
-- Customer ids that are NULL or on more than one cleansed row.
SELECT cst_id, count(*) AS row_count FROM cleansed_customers GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
