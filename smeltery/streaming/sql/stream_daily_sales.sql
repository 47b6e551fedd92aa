-- uses: silver_sales
SELECT sls_order_dt AS order_date, count(*) AS line_count, coalesce(sum(sls_quantity), 0)::BIGINT AS units,
    coalesce(sum(sls_sales), 0)::BIGINT AS revenue, count(*) FILTER (sls_ship_dt > sls_due_dt) AS late_shipments
FROM silver_sales
GROUP BY ALL
