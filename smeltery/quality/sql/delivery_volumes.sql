-- uses: inbox_lines as extract_lines, judged_lines
WITH known AS (
    SELECT * FROM extract_lines SEMI JOIN source_layouts USING (source_name)
), counted AS (
    SELECT delivery_date, source_name, count(DISTINCT file_no) AS files, count(fields) - count(reason) AS rows_accepted
    FROM (
        SELECT source_name, unnest((SELECT list(DISTINCT delivery_date) FROM known)) AS delivery_date
        FROM source_layouts
    )
    LEFT JOIN known USING (delivery_date, source_name)
    LEFT JOIN judged_lines USING (delivery_date, source_name, file_no, line_no)
    GROUP BY delivery_date, source_name
)
SELECT counted.*, earlier.rows_accepted AS rows_before,
    (counted.rows_accepted - rows_before) / nullif(rows_before, 0) AS growth,
    counted.files = 0 OR coalesce(5 * abs(counted.rows_accepted - rows_before) > rows_before, false) AS suspicious
FROM counted
ASOF LEFT JOIN (SELECT * FROM counted WHERE files > 0) AS earlier
    ON counted.source_name = earlier.source_name AND counted.delivery_date > earlier.delivery_date
