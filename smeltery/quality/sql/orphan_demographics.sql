-- uses: silver_demographics, silver_customers
SELECT cid
FROM silver_demographics
ANTI JOIN silver_customers ON upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))
