-- uses: held_deliveries, delivered_products
SELECT * EXCLUDE (delivery_date, source_name)
FROM delivered_products JOIN held_deliveries USING (delivery_date)
WHERE source_name = 'crm_prd_info'
