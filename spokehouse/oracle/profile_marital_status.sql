-- uses: cleansed_customers
-- Distinct marital status values.
SELECT DISTINCT cst_material_status FROM cleansed_customers
