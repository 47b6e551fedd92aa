-- uses: judged_lines
SELECT delivery_date, source_name, count(*) - count(reason) AS rows_accepted, count(reason) AS rows_rejected
FROM judged_lines
GROUP BY ALL
