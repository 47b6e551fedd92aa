-- uses: text_cells
SELECT table_name, column_name,
    regexp_replace(regexp_replace(regexp_replace(value, '[A-Z]', 'A', 'g'), '[a-z]', 'a', 'g'), '[0-9]', '9', 'g')
        AS shape,
    count(*) AS row_count, min(value) AS example
FROM text_cells
WHERE layer = 'bronze' AND column_name IN ('cst_key', 'prd_key', 'sls_ord_num', 'sls_prd_key', 'cid', 'id')
GROUP BY ALL
