SELECT raw, sls_ord_num, sls_prd_key, sls_cust_id,
    if(COLUMNS('_dt$') BETWEEN 10000000 AND 99999999, try_strptime(COLUMNS('_dt$')::VARCHAR, '%Y%m%d')::DATE, NULL),
    if(a > 0 AND coalesce(a = q * abs(p), true), a, q * abs(p)) AS sls_sales,
    if(q > 0, q, a // nullif(abs(p), 0)) AS sls_quantity,
    if(p > 0, p, a // nullif(q, 0)) AS sls_price
FROM (
    SELECT line AS raw, *, sls_sales::BIGINT AS a, sls_quantity::BIGINT AS q, sls_price::BIGINT AS p
    FROM crm_sales_details AS line
)
