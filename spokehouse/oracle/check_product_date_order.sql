-- uses: cleansed_products
-- Product versions whose validity ends before it starts.
SELECT * FROM cleansed_products WHERE prd_end_dt < prd_start_dt
