-- uses: silver_sales
SELECT upper(rtrim(sls_ord_num, ' ')) AS order_number, count(*) AS line_count,
    count(DISTINCT sls_cust_id) AS customers, count(DISTINCT sls_order_dt) AS order_dates,
    count(*) - count(sls_cust_id) AS lines_without_customer, count(*) - count(sls_order_dt) AS lines_without_date
FROM silver_sales
WHERE sls_ord_num IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT (sls_cust_id, sls_order_dt)) > 1
