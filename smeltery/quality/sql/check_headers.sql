-- uses: declared_headers
SELECT delivery_date, source_name, file_no, header,
    CASE
        WHEN coalesce(plain, '') = '' THEN 'missing'
        WHEN plain = declared THEN 'matches'
        WHEN list_sort(string_split(plain, ',')) = list_sort(string_split(declared, ',')) THEN 'reordered'
        ELSE 'different'
    END AS status,
    status = 'matches' AS harmless
FROM (
    SELECT delivery_date, source_name, file_no, max(line_text) FILTER (line_no = 1) AS header,
        lower(translate(header, ' "' || chr(65279), '')) AS plain
    FROM inbox_lines
    GROUP BY delivery_date, source_name, file_no
)
JOIN declared_headers USING (source_name)
