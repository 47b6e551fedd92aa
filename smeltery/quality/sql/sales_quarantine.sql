-- uses: silver_sales, silver_products, silver_customers
SELECT *
FROM (
    SELECT * EXCLUDE (dwh_create_date),
        concat_ws(
            ',',
            if(regexp_matches(sls_ord_num, '^ | $') OR regexp_matches(sls_prd_key, '^ | $'), 'spaces', NULL),
            if(
                upper(rtrim(sls_prd_key, ' ')) IN (SELECT upper(rtrim(prd_key, ' ')) FROM silver_products),
                NULL, 'product'
            ),
            if(sls_cust_id IN (SELECT cst_id FROM silver_customers), NULL, 'customer'),
            if(sls_order_dt > least(sls_ship_dt, sls_due_dt), 'sequence', NULL),
            if(
                least(sls_sales, sls_quantity, sls_price) > 0 AND sls_sales = sls_quantity::HUGEINT * sls_price,
                NULL, 'measures'
            )
        ) AS reasons
    FROM silver_sales
)
WHERE reasons <> ''
