-- uses: extract_fields, extract_checks
-- Raw categories from the well-formed lines of the category extract files.
SELECT nullif(f[1], '') AS id, nullif(f[2], '') AS cat, nullif(f[3], '') AS subcat, nullif(f[4], '') AS maintenance
FROM extract_checks WHERE table_name = 'erp_px_cat_g1v2' AND reason IS NULL
