-- uses: all_product_versions as crm_prd_info, silver_products
SELECT * EXCLUDE (dwh_create_date) FROM silver_products
