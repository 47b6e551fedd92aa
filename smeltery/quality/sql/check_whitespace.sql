-- uses: text_cells, checked_text_columns
SELECT *, value LIKE ' %' AS has_leading
FROM text_cells
JOIN checked_text_columns USING (layer, table_name, column_name)
WHERE value LIKE ' %' OR value LIKE '% '
