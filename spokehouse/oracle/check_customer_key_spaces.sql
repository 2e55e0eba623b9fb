-- uses: cleansed_customers
-- Customer numbers with a space at either end.
SELECT cst_key FROM cleansed_customers WHERE cst_key <> trim(cst_key)
