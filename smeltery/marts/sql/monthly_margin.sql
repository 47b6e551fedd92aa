-- uses: sales_at_version
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, prd_line, count(*) AS line_count,
    sum(sls_sales)::BIGINT AS revenue, sum(sls_quantity * prd_cost)::BIGINT AS total_cost,
    revenue - total_cost AS margin, margin / nullif(revenue, 0) AS margin_rate,
    count(*) FILTER (prd_cost <= 0) AS uncosted_lines
FROM sales_at_version
WHERE prd_start_dt IS NOT NULL AND sls_sales IS NOT NULL AND sls_quantity IS NOT NULL
GROUP BY 1, 2
