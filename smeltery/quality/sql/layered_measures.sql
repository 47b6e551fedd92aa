-- uses: silver_sales
SELECT 'bronze' AS layer, * EXCLUDE (sls_order_dt, sls_ship_dt, sls_due_dt) FROM crm_sales_details
UNION ALL BY NAME
SELECT 'silver' AS layer, * FROM silver_sales
