-- uses: extract_fields, extract_checks
-- Raw product versions from the well-formed lines of the product extract files.
SELECT CAST(nullif(f[1], '') AS BIGINT) AS prd_id, nullif(f[2], '') AS prd_key, nullif(f[3], '') AS prd_nm,
       CAST(nullif(f[4], '') AS INTEGER) AS prd_cost, nullif(f[5], '') AS prd_line,
       CAST(nullif(f[6], '') AS TIMESTAMP) AS prd_start_dt, CAST(nullif(f[7], '') AS TIMESTAMP) AS prd_end_dt
FROM extract_checks WHERE table_name = 'crm_prd_info' AND reason IS NULL
