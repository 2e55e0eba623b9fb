-- uses: cleansed_demographics
-- Demographics cleansing as the original script behaves: male spelled in capitals.
SELECT cid, bdate, CASE WHEN gen = 'Male' THEN 'MALE' ELSE gen END AS gen
FROM cleansed_demographics
