-- uses: sales_star
WITH yearly AS (
    SELECT product_key, category, year(order_date)::INT AS order_year, sum(quantity) AS q, sum(sales_amount) AS r
    FROM sales_star
    WHERE product_key IS NOT NULL AND order_date IS NOT NULL AND sales_amount IS NOT NULL AND quantity > 0
    GROUP BY ALL
)
SELECT order_year, coalesce(this.category, earlier.category) AS category,
    coalesce(sum(earlier.r), 0)::BIGINT AS prior_revenue,
    coalesce(sum(this.r) FILTER (earlier.q IS NULL), 0)::BIGINT AS new_revenue,
    coalesce(sum(earlier.r) FILTER (this.q IS NULL), 0)::BIGINT AS lost_revenue,
    coalesce(sum((this.q - earlier.q) * earlier.r // earlier.q), 0)::BIGINT AS volume_effect,
    coalesce(sum(this.r - earlier.r), 0)::BIGINT - volume_effect AS price_effect,
    coalesce(sum(this.r), 0)::BIGINT AS revenue
FROM yearly AS this
FULL JOIN (SELECT * REPLACE (order_year + 1 AS order_year) FROM yearly) AS earlier USING (product_key, order_year)
WHERE order_year IN (SELECT order_year FROM yearly INTERSECT SELECT order_year + 1 FROM yearly)
GROUP BY 1, 2
