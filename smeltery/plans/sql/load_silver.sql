-- uses: silver_customers, silver_products, silver_sales, silver_demographics, silver_locations
-- uses: silver_categories
SELECT 'crm_cust_info' AS table_name, 1 AS step, (SELECT count(*) FROM crm_cust_info) AS rows_read,
    count(*) AS rows_stored, max(dwh_create_date) AS loaded_at
FROM silver_customers
UNION ALL
SELECT 'crm_prd_info', 2, (SELECT count(*) FROM crm_prd_info), count(*), max(dwh_create_date)
FROM silver_products
UNION ALL
SELECT 'crm_sales_details', 3, (SELECT count(*) FROM crm_sales_details), count(*), max(dwh_create_date)
FROM silver_sales
UNION ALL
SELECT 'erp_cust_az12', 4, (SELECT count(*) FROM erp_cust_az12), count(*), max(dwh_create_date)
FROM silver_demographics
UNION ALL
SELECT 'erp_loc_a101', 5, (SELECT count(*) FROM erp_loc_a101), count(*), max(dwh_create_date)
FROM silver_locations
UNION ALL
SELECT 'erp_px_cat_g1v2', 6, (SELECT count(*) FROM erp_px_cat_g1v2), count(*), max(dwh_create_date)
FROM silver_categories
