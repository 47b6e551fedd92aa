-- uses: held_deliveries, ingest_customer_files
SELECT * EXCLUDE (delivery_date, source_name)
FROM ingest_customer_files JOIN held_deliveries USING (delivery_date)
WHERE source_name = 'crm_cust_info'
