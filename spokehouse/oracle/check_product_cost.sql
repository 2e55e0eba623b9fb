-- uses: cleansed_products
-- Negative or missing product costs.
SELECT prd_cost FROM cleansed_products WHERE prd_cost < 0 OR prd_cost IS NULL
