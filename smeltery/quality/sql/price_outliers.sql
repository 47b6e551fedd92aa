-- uses: silver_sales
WITH priced AS (
    SELECT sls_ord_num, upper(rtrim(sls_prd_key, ' ')) AS product_number, sls_order_dt, sls_price
    FROM silver_sales
    WHERE sls_price > 0
)
SELECT *
FROM priced
JOIN (
    SELECT product_number, list(sls_price ORDER BY sls_price)[(count(*) + 1) // 2] AS usual_price
    FROM priced
    GROUP BY ALL
) USING (product_number)
WHERE sls_price >= 10 * usual_price OR 10 * sls_price <= usual_price
