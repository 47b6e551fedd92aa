-- uses: held_deliveries
SELECT fields[1] AS cid, try_cast(fields[2] AS DATE) AS bdate, fields[3] AS gen
FROM judged_lines JOIN held_deliveries USING (source_name, delivery_date)
WHERE source_name = 'erp_cust_az12' AND reason IS NULL
