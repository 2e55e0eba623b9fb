-- Raw product versions whose derived category id is not a known category.
SELECT * FROM crm_prd_info p
WHERE NOT EXISTS (
    SELECT 1 FROM erp_px_cat_g1v2 g
    WHERE upper(rtrim(g.id)) = upper(rtrim(replace(substring(p.prd_key, 1, 5), '-', '_'))))
