-- uses: silver_products
SELECT * EXCLUDE (dwh_create_date) FROM silver_products WHERE prd_end_dt IS NULL
