-- uses: cleansed_customers, cleansed_demographics, cleansed_locations
-- Customer dimension: CRM customers with ERP demographics and locations, keys 1..N.
SELECT CAST(row_number() OVER (
           ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST, first_name NULLS FIRST,
                    last_name NULLS FIRST, country NULLS FIRST, marital_status NULLS FIRST, gender NULLS FIRST,
                    birthdate NULLS FIRST, create_date NULLS FIRST) AS BIGINT) AS customer_key,
       *
FROM (
    SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
           c.cst_lastname AS last_name, l.cntry AS country, c.cst_material_status AS marital_status,
           coalesce(nullif(c.cst_gndr, 'n/a'), a.gen, 'n/a') AS gender, a.bdate AS birthdate,
           c.cst_create_date AS create_date
    FROM cleansed_customers c
    LEFT JOIN cleansed_demographics a ON upper(rtrim(c.cst_key)) = upper(rtrim(a.cid))
    LEFT JOIN cleansed_locations l ON upper(rtrim(c.cst_key)) = upper(rtrim(l.cid))
) merged
