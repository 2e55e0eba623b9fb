-- uses: extract_fields, extract_checks
-- Raw demographics from the well-formed lines of the demographics extract files.
SELECT nullif(f[1], '') AS cid, CAST(nullif(f[2], '') AS DATE) AS bdate, nullif(f[3], '') AS gen
FROM extract_checks WHERE table_name = 'erp_cust_az12' AND reason IS NULL
