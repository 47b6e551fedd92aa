-- uses: silver_customers, layered_products
SELECT *, count(*) AS total_duplicates
FROM (
    SELECT layer, 'crm_prd_info' AS table_name, prd_id AS key_value FROM layered_products
    UNION ALL SELECT 'bronze', 'crm_cust_info', cst_id FROM crm_cust_info
    UNION ALL SELECT 'silver', 'crm_cust_info', cst_id FROM silver_customers
)
GROUP BY ALL
HAVING count(key_value) <> 1
