-- uses: delivered_products
SELECT * EXCLUDE (delivery_date) FROM delivered_products
