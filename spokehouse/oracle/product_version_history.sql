-- uses: cleansed_products, cleansed_categories
SELECT prd_id AS product_id, prd_key AS product_number, prd_nm AS product_name, cat_id AS category_id,
       cat AS category, subcat AS subcategory, maintenance, prd_cost AS cost, prd_line AS product_line,
       prd_start_dt AS start_date, prd_end_dt AS end_date, prd_end_dt IS NULL AS is_current
FROM cleansed_products p
LEFT JOIN cleansed_categories g ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(g.id, ' '))
