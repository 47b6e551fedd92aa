-- uses: silver_locations, silver_customers
SELECT cid
FROM silver_locations
WHERE upper(rtrim(cid, ' ')) NOT IN (SELECT upper(rtrim(cst_key, ' ')) FROM silver_customers)
