-- uses: fact_sales
SELECT source.*, gold.* EXCLUDE (order_month)
FROM (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS source_lines,
        coalesce(sum(raw.sls_sales), 0)::BIGINT AS bronze_amount,
        coalesce(sum(sls_sales), 0)::BIGINT AS silver_amount,
        count(*) FILTER (raw.sls_sales IS DISTINCT FROM sls_sales) AS repaired_lines
    FROM repaired_sales
    GROUP BY ALL
) AS source
JOIN (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS gold_lines,
        coalesce(sum(sales_amount), 0)::BIGINT AS gold_amount,
        coalesce(sum(sales_amount) FILTER (product_key IS NULL OR customer_key IS NULL), 0)::BIGINT
            AS unmatched_amount
    FROM fact_sales
    GROUP BY ALL
) AS gold ON source.order_month IS NOT DISTINCT FROM gold.order_month
