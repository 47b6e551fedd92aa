-- uses: dim_customers
SELECT * EXCLUDE (customer_key) FROM dim_customers
