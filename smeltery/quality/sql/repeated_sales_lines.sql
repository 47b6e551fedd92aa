SELECT upper(rtrim(sls_ord_num, ' ')) AS order_number, upper(rtrim(sls_prd_key, ' ')) AS product_number,
    count(*) AS line_count,
    count(DISTINCT (sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price))
        AS variants,
    coalesce(sum(sls_sales), 0)::BIGINT AS total_amount
FROM crm_sales_details
WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
GROUP BY ALL
HAVING line_count > 1
