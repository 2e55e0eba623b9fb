-- uses: cleansed_sales
-- Distinct inconsistent, missing or non-positive (sales, quantity, price) triples.
SELECT DISTINCT sls_sales, sls_quantity, sls_price
FROM cleansed_sales
WHERE CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price
   OR sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0
ORDER BY sls_sales NULLS FIRST, sls_quantity NULLS FIRST, sls_price NULLS FIRST
