-- uses: dim_products
SELECT sls_ord_num, sls_prd_key AS product_number, product_key
FROM crm_sales_details
LEFT JOIN dim_products ON upper(rtrim(sls_prd_key, ' ')) = upper(rtrim(dim_products.product_number, ' '))
