-- uses: silver_sales, stable_customer_keys
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_sales, customer_key,
    customer_key IS NOT NULL AS resolved
FROM silver_sales
LEFT JOIN stable_customer_keys ON customer_id = sls_cust_id
WHERE sls_cust_id IS NOT NULL AND first_load IS DISTINCT FROM 1
