-- uses: all_customer_records
WITH by_day AS (
    SELECT * REPLACE ({id: cst_id, day: cst_create_date} AS cst_id)
    FROM all_customer_records
    WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL
), changes AS (
    SELECT cst_id.id AS id, cst_create_date AS valid_from,
        struct_pack(cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr) AS state
    FROM {{by_day as crm_cust_info, silver_customers}}
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY valid_from)
)
SELECT id AS cst_id, (row_number() OVER history)::INT AS version, state.*, valid_from,
    lead(valid_from) OVER history - 1 AS valid_to
FROM changes
WINDOW history AS (PARTITION BY id ORDER BY valid_from)
