-- uses: dim_products
-- Product numbers on more than one dimension row.
SELECT product_number, count(*) AS duplicate_count FROM dim_products GROUP BY product_number HAVING count(*) > 1
