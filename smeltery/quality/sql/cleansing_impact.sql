-- uses: silver_customers, product_successions, preview_product_lines, repaired_sales
-- uses: cleaned_demographics, cleaned_locations
WITH cleansed(table_name, names) AS (VALUES
    ('crm_cust_info', ['cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr']),
    ('crm_prd_info', ['prd_cost', 'prd_line', 'prd_end_dt']),
    ('crm_sales_details', ['sls_order_dt', 'sls_ship_dt', 'sls_due_dt', 'sls_sales', 'sls_quantity', 'sls_price']),
    ('erp_cust_az12', ['cid', 'bdate', 'gen']),
    ('erp_loc_a101', ['cid', 'cntry'])
), changes(source, old_row, new_row) AS (
    SELECT 'crm_cust_info', to_json(raw), to_json(cleaned)
    FROM preview_newest_customers AS raw JOIN silver_customers AS cleaned ON raw.cst_id = cleaned.cst_id
    UNION ALL
    SELECT 'crm_prd_info', to_json({prd_cost: prd_cost, prd_end_dt: prd_end_dt::DATE}),
        to_json({prd_cost: coalesce(prd_cost, 0), prd_end_dt: next_start::DATE - 1})
    FROM product_successions
    UNION ALL
    SELECT 'crm_prd_info', to_json({prd_line: prd_line}), to_json({prd_line: cleaned}) FROM preview_product_lines
    UNION ALL
    SELECT 'crm_sales_details', to_json(raw), to_json(cleaned)
    FROM (
        SELECT raw, sls_sales, sls_quantity, sls_price, strftime(COLUMNS('_dt$'), '%Y%m%d') FROM repaired_sales
    ) AS cleaned
    UNION ALL SELECT 'erp_cust_az12', to_json(raw), to_json(cleaned) FROM cleaned_demographics AS cleaned
    UNION ALL SELECT 'erp_loc_a101', to_json(raw), to_json(cleaned) FROM cleaned_locations AS cleaned
)
SELECT table_name, column_name,
    count(source) FILTER (old_value IS NOT DISTINCT FROM new_value) AS unchanged,
    count(new_value) FILTER (old_value IS NULL) AS filled,
    count(old_value) FILTER (new_value IS NULL) AS blanked,
    count(*) FILTER (old_value <> new_value) AS rewritten
FROM (
    SELECT *, old_row ->> column_name AS old_value, new_row ->> column_name AS new_value
    FROM (SELECT table_name, unnest(names) AS column_name FROM cleansed)
    LEFT JOIN changes ON source = table_name AND json_exists(old_row, column_name)
)
GROUP BY ALL
