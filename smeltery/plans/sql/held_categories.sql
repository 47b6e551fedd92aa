-- uses: held_deliveries
SELECT fields[1] AS id, fields[2] AS cat, fields[3] AS subcat, fields[4] AS maintenance
FROM judged_lines JOIN held_deliveries USING (source_name, delivery_date)
WHERE source_name = 'erp_px_cat_g1v2' AND reason IS NULL
