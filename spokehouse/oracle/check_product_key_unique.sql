-- uses: dim_products
-- Surrogate product keys on more than one dimension row.
SELECT product_key, count(*) AS duplicate_count FROM dim_products GROUP BY product_key HAVING count(*) > 1
