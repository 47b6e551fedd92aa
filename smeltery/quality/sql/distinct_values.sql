-- uses: text_cells
SELECT *, count(*) AS row_count
FROM text_cells
WHERE column_name IN (
    'cst_gndr', 'cst_marital_status', 'prd_line', 'gen', 'cntry', 'cat', 'subcat', 'maintenance'
)
GROUP BY ALL
