-- uses: held_deliveries
SELECT fields[1] AS cid, fields[2] AS cntry
FROM judged_lines JOIN held_deliveries USING (source_name, delivery_date)
WHERE source_name = 'erp_loc_a101' AND reason IS NULL
