-- uses: silver_locations, silver_customers
SELECT cst_id, cst_key
FROM silver_customers
ANTI JOIN silver_locations ON upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))
