-- uses: cleansed_locations
-- Distinct country values, sorted.
SELECT DISTINCT cntry FROM cleansed_locations ORDER BY cntry NULLS FIRST
