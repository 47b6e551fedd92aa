-- uses: judged_lines
SELECT * EXCLUDE (fields) FROM judged_lines WHERE reason IS NOT NULL
