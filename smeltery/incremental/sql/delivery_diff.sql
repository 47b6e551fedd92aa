-- uses: ingest_customer_files
WITH deliveries AS (
    SELECT delivery_date, lag(delivery_date) OVER (ORDER BY delivery_date) AS previous
    FROM (SELECT DISTINCT delivery_date FROM extract_lines WHERE source_name = 'crm_cust_info')
    QUALIFY previous IS NOT NULL
), by_delivery AS (
    SELECT * REPLACE ({id: cst_id, delivery: delivery_date} AS cst_id)
    FROM ingest_customer_files
    WHERE cst_id IS NOT NULL
), snapshots AS (
    SELECT delivery_date AS taken_on, cst_id.id AS cst_id, to_json(cleaned) AS record
    FROM {{by_delivery as crm_cust_info, silver_customers}} AS cleaned
), compared AS (
    SELECT delivery_date, cst_id,
        CASE WHEN old.record IS NULL THEN 'insert' WHEN new.record IS NULL THEN 'delete' ELSE 'update' END
            AS change_type,
        [
            name
            FOR name IN [
                'cst_key', 'cst_firstname', 'cst_lastname', 'cst_marital_status', 'cst_gndr', 'cst_create_date'
            ]
            IF (old.record ->> name) IS DISTINCT FROM (new.record ->> name)
        ] AS changed
    FROM (SELECT * FROM deliveries JOIN snapshots ON taken_on = previous) AS old
    FULL JOIN (SELECT * FROM deliveries JOIN snapshots ON taken_on = delivery_date) AS new
        USING (delivery_date, cst_id)
)
SELECT * EXCLUDE (changed), if(change_type = 'update', array_to_string(changed, ','), NULL) AS changed_columns
FROM compared
WHERE len(changed) > 0
