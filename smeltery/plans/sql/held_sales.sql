-- uses: held_deliveries, ingest_sales_files
SELECT * EXCLUDE (delivery_date, source_name)
FROM ingest_sales_files JOIN held_deliveries USING (delivery_date)
WHERE source_name = 'crm_sales_details'
