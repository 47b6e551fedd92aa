-- uses: silver_sales
SELECT strftime(calendar_date, '%Y%m%d')::INT AS date_key, calendar_date, year(calendar_date)::INT AS year,
    quarter(calendar_date)::INT AS quarter, month(calendar_date)::INT AS month, day(calendar_date)::INT AS day,
    isoyear(calendar_date)::INT AS iso_year, week(calendar_date)::INT AS iso_week,
    isodow(calendar_date)::INT AS iso_weekday, iso_weekday >= 6 AS is_weekend
FROM (
    SELECT unnest(generate_series(first_day, last_day(first_day), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM (
        SELECT DISTINCT date_trunc('month', unnest([sls_order_dt, sls_ship_dt, sls_due_dt])) AS first_day
        FROM silver_sales
    )
)
