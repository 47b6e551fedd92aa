-- uses: silver_products
SELECT prd_key, prd_nm, prd_cost FROM silver_products WHERE prd_end_dt IS NULL
