-- uses: extract_fields, extract_checks
-- Raw locations from the well-formed lines of the location extract files.
SELECT nullif(f[1], '') AS cid, nullif(f[2], '') AS cntry
FROM extract_checks WHERE table_name = 'erp_loc_a101' AND reason IS NULL
