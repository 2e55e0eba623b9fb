-- Non-header, non-blank lines of the six extract files, split on every comma.
SELECT file_name, line_no, line, table_name, string_split(text, ',') AS f
FROM (
    SELECT file_name, line_no, line,
           CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text,
           CASE WHEN suffix(file_name, 'source_crm/cust_info.csv') THEN 'crm_cust_info'
                WHEN suffix(file_name, 'source_crm/prd_info.csv') THEN 'crm_prd_info'
                WHEN suffix(file_name, 'source_crm/sales_details.csv') THEN 'crm_sales_details'
                WHEN suffix(file_name, 'source_erp/cust_az12.csv') THEN 'erp_cust_az12'
                WHEN suffix(file_name, 'source_erp/loc_a101.csv') THEN 'erp_loc_a101'
                WHEN suffix(file_name, 'source_erp/px_cat_g1v2.csv') THEN 'erp_px_cat_g1v2' END AS table_name
    FROM extract_lines
) lines
WHERE line_no <> 1 AND text <> '' AND table_name IS NOT NULL
