-- uses: silver_sales
WITH visits AS (
    SELECT sls_cust_id, date_trunc('month', sls_order_dt)::DATE AS order_month,
        min(order_month) OVER (PARTITION BY sls_cust_id) AS cohort_month
    FROM silver_sales
    WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
    count(DISTINCT sls_cust_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention
FROM visits
JOIN (SELECT cohort_month, count(DISTINCT sls_cust_id) AS cohort_size FROM visits GROUP BY ALL)
    USING (cohort_month)
GROUP BY 1, 2, cohort_size
