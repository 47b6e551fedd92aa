-- uses: sales_star
SELECT year(order_date)::INT AS order_year, country, count(*) AS line_count, avg(days) AS mean_days,
    list(days ORDER BY days)[(count(*) * 50 + 99) // 100] AS median_days,
    list(days ORDER BY days)[(count(*) * 95 + 99) // 100] AS p95_days,
    avg((shippin_date > due_date)::INT) AS late_share
FROM (SELECT *, (shippin_date - order_date)::INT AS days FROM sales_star)
WHERE days >= 0 AND due_date IS NOT NULL
GROUP BY 1, 2
