-- uses: silver_products
SELECT *
FROM crm_sales_details
WHERE upper(rtrim(sls_prd_key, ' ')) NOT IN (SELECT upper(rtrim(prd_key, ' ')) FROM silver_products)
