-- uses: cleansed_products
-- Product version ids that are NULL or on more than one cleansed row.
SELECT prd_id, count(*) AS row_count FROM cleansed_products GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
