-- uses: extract_fields, extract_checks
-- Every malformed extract line with the reason it is rejected.
SELECT file_name, line_no, line, reason FROM extract_checks WHERE reason IS NOT NULL
