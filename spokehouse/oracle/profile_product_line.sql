-- uses: cleansed_products
-- Distinct product lines.
SELECT DISTINCT prd_line FROM cleansed_products
