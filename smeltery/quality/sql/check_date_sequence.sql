-- uses: silver_sales
SELECT *
FROM (
    SELECT 'bronze' AS layer, sls_ord_num, sls_prd_key, sls_cust_id, COLUMNS('_dt$') FROM crm_sales_details
    UNION ALL
    SELECT 'silver', sls_ord_num, sls_prd_key, sls_cust_id, strftime(COLUMNS('_dt$'), '%Y%m%d')::INT
    FROM silver_sales
)
WHERE sls_order_dt > least(sls_ship_dt, sls_due_dt)
