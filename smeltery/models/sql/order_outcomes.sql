-- uses: silver_sales
SELECT upper(rtrim(sls_ord_num, ' ')) AS order_number, min(sls_order_dt) AS order_date,
    max(sls_ship_dt) > min(sls_due_dt) AS is_late
FROM silver_sales
WHERE sls_ord_num IS NOT NULL AND COLUMNS('_dt$') IS NOT NULL
GROUP BY ALL
