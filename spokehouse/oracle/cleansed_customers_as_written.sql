-- uses: cleansed_customers
-- Customer cleansing as the original script behaves: decoded gender and marital status swap columns.
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_gndr AS cst_material_status,
       cst_material_status AS cst_gndr, cst_create_date
FROM cleansed_customers
