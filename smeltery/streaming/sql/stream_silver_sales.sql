-- uses: silver_sales
SELECT * EXCLUDE (dwh_create_date) FROM silver_sales
