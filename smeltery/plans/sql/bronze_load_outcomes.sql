-- uses: judged_lines
WITH per_file AS (
    SELECT delivery_date, source_name, count(fields) AS lines, count(reason) AS rejected
    FROM extract_lines
    LEFT JOIN judged_lines USING (delivery_date, source_name, file_no, line_no)
    GROUP BY delivery_date, source_name, file_no
), due AS (
    SELECT step, source_name, unnest((SELECT list(DISTINCT delivery_date) FROM extract_lines)) AS delivery_date
    FROM source_layouts
), per_table AS (
    SELECT delivery_date, source_name, step, coalesce(sum(lines), 0)::BIGINT AS lines,
        coalesce(sum(rejected), 0)::BIGINT AS rejected, coalesce(max(rejected) > 10, true) AS fails
    FROM due
    LEFT JOIN per_file USING (delivery_date, source_name)
    GROUP BY ALL
)
SELECT delivery_date, 'bronze' AS layer, source_name AS table_name, step,
    CASE WHEN step > failed_step THEN 'skipped' WHEN fails THEN 'failed' ELSE 'loaded' END AS status,
    if(status = 'skipped', 0, lines) AS rows_read,
    if(status = 'skipped', 0, rejected) AS rows_rejected,
    if(status = 'loaded', lines - rejected, 0) AS rows_written
FROM (SELECT *, min(step) FILTER (fails) OVER (PARTITION BY delivery_date) AS failed_step FROM per_table)
