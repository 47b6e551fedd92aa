-- uses: sales_star
SELECT grouping(country, gender, marital_status)::INT AS totalled, country, gender, marital_status,
    count(*) AS line_count, count(DISTINCT customer_id) AS buyers,
    coalesce(sum(sales_amount), 0)::BIGINT AS revenue
FROM sales_star
GROUP BY CUBE (country, gender, marital_status)
HAVING count(*) > 0
