WITH due AS (
    SELECT unnest(['card', 'bank', 'settlements']) AS feed, d::DATE AS delivered_on
    FROM (
        SELECT unnest(generate_series(min(delivered_on), max(delivered_on), INTERVAL 1 DAY)) AS d FROM records_as_sent
    )
), lags AS (
    SELECT feed, delivered_on, true AS came, delivered_on - record_date AS lag FROM records_as_sent
)
SELECT feed, delivered_on, count(came) AS row_count, count(came) = 0 AS is_missing,
       count(*) FILTER (lag > 1) AS late_rows, count(*) FILTER (lag < 0) AS future_rows,
       count(came) - count(lag) AS undated_rows, max(lag)::INT AS max_lag_days
FROM due LEFT JOIN lags USING (feed, delivered_on)
GROUP BY ALL
