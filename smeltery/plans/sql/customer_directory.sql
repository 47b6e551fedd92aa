-- uses: silver_customers
SELECT cst_id, cst_firstname, cst_lastname FROM silver_customers
