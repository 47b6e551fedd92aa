-- uses: sales_star
WITH lines AS (
    SELECT * FROM sales_star WHERE shippin_date >= order_date
), days AS (
    SELECT category,
        unnest(generate_series(DATE '2021-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS snapshot_date
    FROM (SELECT DISTINCT category FROM lines)
)
SELECT snapshot_date, days.category,
    count(*) FILTER (order_date = snapshot_date) AS ordered_lines,
    count(*) FILTER (shippin_date = snapshot_date) AS shipped_lines,
    count(*) FILTER (shippin_date > snapshot_date) AS open_lines,
    count(DISTINCT upper(rtrim(order_number, ' '))) FILTER (shippin_date > snapshot_date) AS open_orders,
    coalesce(sum(sales_amount) FILTER (shippin_date > snapshot_date), 0)::BIGINT AS open_amount,
    count(*) FILTER (shippin_date > snapshot_date AND due_date <= snapshot_date) AS overdue_lines
FROM days
LEFT JOIN lines
    ON days.category IS NOT DISTINCT FROM lines.category AND snapshot_date BETWEEN order_date AND shippin_date
GROUP BY ALL
