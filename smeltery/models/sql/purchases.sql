-- uses: silver_sales
SELECT DISTINCT sls_cust_id AS customer_id, upper(rtrim(sls_prd_key, ' ')) AS product_number,
    sls_order_dt < DATE '2024-07-01' AS is_past
FROM silver_sales
WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL AND sls_prd_key IS NOT NULL
