-- uses: check_whitespace, check_costs, check_period_order, check_int_dates, check_date_sequence
-- uses: check_measures, check_future_dates, key_violations, orphan_sales_products, orphan_sales_customers
-- uses: orphan_locations, join_fanout, star_integrity
WITH assertions AS (
    SELECT layer, table_name, 'check_whitespace' AS rule, column_name FROM checked_text_columns
    UNION ALL
    SELECT unnest(layers), table_name, rule, column_name
    FROM (VALUES
        (['bronze', 'silver'], 'crm_cust_info', 'key_violations', 'cst_id'),
        (['bronze', 'silver'], 'crm_prd_info', 'key_violations', 'prd_id'),
        (['bronze', 'silver'], 'crm_prd_info', 'check_costs', 'prd_cost'),
        (['bronze', 'silver'], 'crm_prd_info', 'check_period_order', 'prd_end_dt'),
        (['bronze'], 'crm_sales_details', 'check_int_dates', 'sls_order_dt'),
        (['bronze'], 'crm_sales_details', 'check_int_dates', 'sls_ship_dt'),
        (['bronze'], 'crm_sales_details', 'check_int_dates', 'sls_due_dt'),
        (['bronze', 'silver'], 'crm_sales_details', 'check_date_sequence', 'sls_order_dt'),
        (['bronze', 'silver'], 'crm_sales_details', 'check_measures', 'sls_sales'),
        (['bronze', 'silver'], 'crm_sales_details', 'orphan_sales_products', 'sls_prd_key'),
        (['bronze', 'silver'], 'crm_sales_details', 'orphan_sales_customers', 'sls_cust_id'),
        (['bronze', 'silver'], 'erp_cust_az12', 'check_future_dates', 'bdate'),
        (['bronze'], 'erp_loc_a101', 'orphan_locations', 'cid'),
        (['gold'], 'dim_customers', 'join_fanout', 'customer_id'),
        (['gold'], 'dim_products', 'join_fanout', 'product_number'),
        (['gold'], 'fact_sales', 'star_integrity', 'product_key')
    ) AS listed(layers, table_name, rule, column_name)
), offences AS (
    SELECT layer, 'check_whitespace' AS rule, column_name FROM check_whitespace
    UNION ALL SELECT layer, 'key_violations', if(table_name = 'crm_cust_info', 'cst_id', 'prd_id')
        FROM key_violations
    UNION ALL SELECT layer, 'check_costs', 'prd_cost' FROM check_costs
    UNION ALL SELECT layer, 'check_period_order', 'prd_end_dt' FROM check_period_order
    UNION ALL SELECT 'bronze', 'check_int_dates', column_name FROM check_int_dates WHERE reason = 'out_of_bounds'
    UNION ALL SELECT layer, 'check_date_sequence', 'sls_order_dt' FROM check_date_sequence
    UNION ALL SELECT layer, 'check_measures', 'sls_sales' FROM check_measures
    UNION ALL SELECT unnest(['bronze', 'silver']), 'orphan_sales_products', 'sls_prd_key'
        FROM orphan_sales_products
    UNION ALL SELECT unnest(['bronze', 'silver']), 'orphan_sales_customers', 'sls_cust_id'
        FROM orphan_sales_customers
    UNION ALL SELECT 'bronze', 'check_future_dates', 'bdate' FROM check_future_dates
    UNION ALL SELECT 'bronze', 'orphan_locations', 'cid' FROM orphan_locations
    UNION ALL SELECT 'gold', 'join_fanout', if(dimension = 'dim_customers', 'customer_id', 'product_number')
        FROM join_fanout
    UNION ALL SELECT 'gold', 'star_integrity', 'product_key' FROM star_integrity WHERE missing_product
)
SELECT assertions.*, coalesce(found, 0) AS violations, found IS NULL AS passed
FROM assertions
LEFT JOIN (SELECT *, count(*) AS found FROM offences GROUP BY ALL) USING (layer, rule, column_name)
