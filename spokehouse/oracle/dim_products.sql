-- uses: cleansed_products, cleansed_categories
-- Product dimension: current versions with categories, keys 1..N by start date and number.
SELECT CAST(row_number() OVER (
           ORDER BY start_date NULLS FIRST, product_number NULLS FIRST, product_id NULLS FIRST,
                    product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
                    subcategory NULLS FIRST, maintenance NULLS FIRST, cost NULLS FIRST,
                    product_line NULLS FIRST) AS BIGINT) AS product_key,
       product_id, product_number, product_name, category_id, category, subcategory, maintenance, cost,
       product_line, start_date
FROM (
    SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
           g.cat AS category, g.subcat AS subcategory, g.maintenance, p.prd_cost AS cost, p.prd_line AS product_line,
           p.prd_start_dt AS start_date
    FROM cleansed_products p
    LEFT JOIN cleansed_categories g ON upper(rtrim(p.cat_id)) = upper(rtrim(g.id))
    WHERE p.prd_end_dt IS NULL
) current_products
