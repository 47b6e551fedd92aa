-- uses: silver_customers, silver_demographics, silver_locations
SELECT crm.*, bdate, gen, cntry, coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender
FROM silver_customers AS crm
LEFT JOIN silver_demographics AS person ON upper(rtrim(cst_key, ' ')) = upper(rtrim(person.cid, ' '))
LEFT JOIN silver_locations AS place ON upper(rtrim(cst_key, ' ')) = upper(rtrim(place.cid, ' '))
