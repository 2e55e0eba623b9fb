-- uses: cleansed_products
-- Product names with a space at either end.
SELECT prd_nm FROM cleansed_products WHERE prd_nm <> trim(prd_nm)
