-- uses: extract_fields, extract_checks
-- Raw customers from the well-formed lines of the customer extract files.
SELECT CAST(nullif(f[1], '') AS BIGINT) AS cst_id, nullif(f[2], '') AS cst_key, nullif(f[3], '') AS cst_firstname,
       nullif(f[4], '') AS cst_lastname, nullif(f[5], '') AS cst_material_status, nullif(f[6], '') AS cst_gndr,
       CAST(nullif(f[7], '') AS DATE) AS cst_create_date
FROM extract_checks WHERE table_name = 'crm_cust_info' AND reason IS NULL
