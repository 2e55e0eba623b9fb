-- uses: cleansed_demographics
-- Distinct ERP gender values.
SELECT DISTINCT gen FROM cleansed_demographics
