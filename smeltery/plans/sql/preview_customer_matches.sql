-- uses: matched_customers
SELECT cst_id, cst_key, cst_gndr, bdate, gen, cntry FROM matched_customers
