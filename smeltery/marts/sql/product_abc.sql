-- uses: fact_sales
SELECT * EXCLUDE (everything),
    CASE
        WHEN (running_revenue - revenue)::HUGEINT * 100 < everything * 80 THEN 'A'
        WHEN (running_revenue - revenue)::HUGEINT * 100 < everything * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT *, row_number() OVER ranking AS place, (sum(revenue) OVER ranking)::BIGINT AS running_revenue,
        sum(revenue) OVER () AS everything
    FROM (
        SELECT product_key, product_number,
            coalesce(sum(sales_amount) FILTER (sales_amount > 0), 0)::BIGINT AS revenue
        FROM dim_products
        LEFT JOIN fact_sales USING (product_key)
        GROUP BY ALL
    )
    WINDOW ranking AS (ORDER BY revenue DESC, product_key)
)
