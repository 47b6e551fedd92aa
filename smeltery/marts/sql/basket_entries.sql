SELECT DISTINCT upper(rtrim(sls_ord_num, ' ')) AS basket, upper(rtrim(sls_prd_key, ' ')) AS item
FROM crm_sales_details
WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
