-- uses: source_layouts
SELECT delivery_date, source_name, file_no, line_no, line_text,
    list(nullif(field, '') ORDER BY place) AS fields,
    CASE
        WHEN bool_or(field IS NULL OR kind IS NULL) THEN 'field_count'
        WHEN NOT bool_and(field = '' OR CASE kind
            WHEN 'bigint' THEN field SIMILAR TO '[+-]?[0-9]+' AND try_cast(field AS BIGINT) IS NOT NULL
            WHEN 'int' THEN field SIMILAR TO '[+-]?[0-9]+' AND try_cast(field AS INTEGER) IS NOT NULL
            WHEN 'date' THEN coalesce(try_cast(field AS DATE)::VARCHAR = field, false) AND length(field) = 10
            WHEN 'timestamp' THEN length(field) IN (10, 19)
                AND coalesce(try_cast(field AS TIMESTAMP)::VARCHAR IN (field, field || ' 00:00:00'), false)
            ELSE true
        END) THEN 'bad_value'
        WHEN bool_or(kind = 'text' AND length(field) > 50) THEN 'too_long'
    END AS reason
FROM (
    SELECT *, unnest(parts) AS field, unnest(kinds) AS kind, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(line_text, ',') AS parts FROM extract_lines)
    JOIN source_layouts USING (source_name)
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
)
GROUP BY delivery_date, source_name, file_no, line_no, line_text
