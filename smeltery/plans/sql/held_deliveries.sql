-- uses: bronze_load_outcomes
SELECT table_name AS source_name, max(delivery_date) AS delivery_date
FROM bronze_load_outcomes
WHERE status = 'loaded'
GROUP BY ALL
