-- uses: matched_customers
SELECT row_number() OVER (ORDER BY customer_id, gender, birthdate NULLS FIRST, country NULLS FIRST)
        AS customer_key,
    *
FROM (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, gender, bdate, cntry, cst_marital_status,
        cst_create_date
    FROM matched_customers
) AS named(
    customer_id, customer_number, first_name, last_name, gender, birthdate, country, marital_status,
    create_date
)
