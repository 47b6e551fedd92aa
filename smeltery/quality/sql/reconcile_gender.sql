-- uses: matched_customers
SELECT DISTINCT cst_gndr, gen, gender AS new_gen FROM matched_customers ORDER BY ALL NULLS FIRST
