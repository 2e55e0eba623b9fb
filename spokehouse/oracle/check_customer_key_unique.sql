-- uses: dim_customers
-- Surrogate customer keys on more than one dimension row.
SELECT customer_key, count(*) AS duplicate_count FROM dim_customers GROUP BY customer_key HAVING count(*) > 1
