-- uses: silver_sales
WITH months AS (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month,
        count(DISTINCT upper(rtrim(sls_ord_num, ' '))) AS order_count, count(DISTINCT sls_cust_id) AS buyers,
        coalesce(sum(sls_quantity), 0)::BIGINT AS units, coalesce(sum(sls_sales), 0)::BIGINT AS revenue
    FROM silver_sales
    WHERE sls_order_dt IS NOT NULL
    GROUP BY ALL
)
SELECT this.*,
    (sum(this.revenue) OVER (PARTITION BY year(this.order_month) ORDER BY this.order_month))::BIGINT
        AS revenue_to_date,
    earlier.revenue AS prior_revenue,
    this.revenue / nullif(earlier.revenue, 0) - 1 AS growth
FROM months AS this
LEFT JOIN months AS earlier ON earlier.order_month = this.order_month - INTERVAL 1 YEAR
