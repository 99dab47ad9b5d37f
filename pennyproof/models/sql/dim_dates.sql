SELECT d::DATE AS date_day, year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month,
       strftime(d, '%b') AS month_name, strftime(d, '%w')::INT AS day_of_week, strftime(d, '%a') AS day_name,
       make_date(year(d), month(d), 1) AS month_start, d > DATE '2026-03-31' AS is_outside_q1
FROM (
    SELECT unnest(generate_series(min(posted_date), max(posted_date), INTERVAL 1 DAY)) AS d FROM int_payments_unioned
)
