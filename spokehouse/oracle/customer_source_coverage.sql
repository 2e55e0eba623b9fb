-- uses: cleansed_customers, cleansed_demographics, cleansed_locations
-- Matched, unmatched and repeated ids of each ERP source against cleansed CRM customers.
WITH sources AS (
    SELECT 'erp_cust_az12' AS source, cid FROM cleansed_demographics
    UNION ALL
    SELECT 'erp_loc_a101', cid FROM cleansed_locations
), names AS (
    SELECT 'erp_cust_az12' AS source UNION ALL SELECT 'erp_loc_a101'
)
SELECT n.source,
       (SELECT count(*) FROM cleansed_customers c WHERE EXISTS (
            SELECT 1 FROM sources s WHERE s.source = n.source AND upper(rtrim(s.cid)) = upper(rtrim(c.cst_key))))
           AS matched_customers,
       (SELECT count(*) FROM cleansed_customers c WHERE NOT EXISTS (
            SELECT 1 FROM sources s WHERE s.source = n.source AND upper(rtrim(s.cid)) = upper(rtrim(c.cst_key))))
           AS unmatched_customers,
       (SELECT count(*) FROM sources s WHERE s.source = n.source AND NOT EXISTS (
            SELECT 1 FROM cleansed_customers c WHERE upper(rtrim(s.cid)) = upper(rtrim(c.cst_key))))
           AS orphan_source_rows,
       (SELECT count(*) FROM (SELECT upper(rtrim(cid)) AS k FROM sources s
                              WHERE s.source = n.source AND cid IS NOT NULL GROUP BY k HAVING count(*) > 1))
           AS repeated_source_ids
FROM names n
