-- uses: cleansed_categories
-- Distinct maintenance flags.
SELECT DISTINCT maintenance FROM cleansed_categories
