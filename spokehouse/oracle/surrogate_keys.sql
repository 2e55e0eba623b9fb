-- Every raw customer row numbered 1..N by all its columns.
SELECT CAST(row_number() OVER (
           ORDER BY cst_id NULLS FIRST, cst_key NULLS FIRST, cst_firstname NULLS FIRST, cst_lastname NULLS FIRST,
                    cst_material_status NULLS FIRST, cst_gndr NULLS FIRST, cst_create_date NULLS FIRST) AS BIGINT)
           AS row_key,
       *
FROM crm_cust_info
