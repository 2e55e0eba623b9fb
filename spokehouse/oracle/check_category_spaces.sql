-- uses: cleansed_categories
-- Category rows with a space at either end of category, subcategory or maintenance.
SELECT id, cat, subcat, maintenance FROM cleansed_categories
WHERE cat <> trim(cat) OR subcat <> trim(subcat) OR maintenance <> trim(maintenance)
