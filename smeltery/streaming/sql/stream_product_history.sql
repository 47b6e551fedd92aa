-- uses: silver_products
SELECT * EXCLUDE (dwh_create_date) FROM silver_products
