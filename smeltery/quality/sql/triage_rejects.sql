-- uses: declared_headers
WITH attempts AS (
    SELECT delivery_date, source_name, file_no, line_no, reason AS first_reason, line_text AS original,
        if(contains(line_text, ','), regexp_replace(line_text, ',$', ''), replace(line_text, ';', ',')) AS line_text
    FROM {{ingest_rejects}}
)
SELECT delivery_date, source_name, file_no, line_no, first_reason AS reason,
    CASE
        WHEN lower(translate(original, ' "' || chr(65279), '')) = declared THEN 'drop_repeated_header'
        WHEN mended.line_text IS NULL THEN 'resend'
        WHEN contains(original, ',') THEN 'trim_trailing_comma'
        ELSE 'replace_semicolons'
    END AS remedy,
    mended.line_text AS mended_text
FROM attempts
JOIN declared_headers USING (source_name)
LEFT JOIN (SELECT * FROM {{attempts as extract_lines, judged_lines}} WHERE reason IS NULL) AS mended
    USING (delivery_date, source_name, file_no, line_no)
