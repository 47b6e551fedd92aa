-- uses: silver_products
SELECT 'bronze' AS layer, * FROM crm_prd_info
UNION ALL BY NAME
SELECT 'silver' AS layer, * FROM silver_products
