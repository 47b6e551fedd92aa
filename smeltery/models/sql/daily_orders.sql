-- uses: sales_star
SELECT product_line, order_date, count(DISTINCT upper(rtrim(order_number, ' '))) AS actual_orders
FROM (
    SELECT product_line, DATE '2021-01-01' + unnest(range(1461))::INT AS order_date
    FROM sales_star
    WHERE order_date BETWEEN DATE '2021-01-01' AND DATE '2024-09-30'
        AND product_line IS NOT NULL AND order_number IS NOT NULL
    GROUP BY product_line
) AS days
LEFT JOIN sales_star USING (product_line, order_date)
GROUP BY ALL
