-- uses: cleansed_demographics
-- Distinct birth dates before 1924 or after the as-of date.
SELECT DISTINCT bdate FROM cleansed_demographics WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2025-06-30'
