-- uses: silver_sales
SELECT row_number() OVER (
        ORDER BY sls_order_dt NULLS FIRST, sls_ord_num NULLS FIRST, sls_prd_key NULLS FIRST,
            sls_cust_id NULLS FIRST, sls_ship_dt NULLS FIRST, sls_due_dt NULLS FIRST, sls_sales NULLS FIRST,
            sls_quantity NULLS FIRST, sls_price NULLS FIRST
    ) AS line_key,
    * EXCLUDE (dwh_create_date)
FROM silver_sales
