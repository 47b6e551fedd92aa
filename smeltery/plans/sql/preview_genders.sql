-- uses: matched_customers
SELECT cst_id, cst_gndr, gen, gender FROM matched_customers
