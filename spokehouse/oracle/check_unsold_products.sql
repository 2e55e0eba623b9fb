-- Raw product versions whose product number appears in no raw sales line.
SELECT * FROM crm_prd_info p
WHERE NOT EXISTS (
    SELECT 1 FROM crm_sales_details s
    WHERE upper(rtrim(s.sls_prd_key)) = upper(rtrim(substring(p.prd_key, 7))))
