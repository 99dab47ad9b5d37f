WITH grid AS (
    SELECT d::DATE AS as_at_date, unnest(['0-7 days', '8-30 days', '31+ days']) AS ageing_bucket,
           unnest([0, 8, 31]) AS youngest, unnest([7, 30, 9999999]) AS oldest
    FROM (SELECT unnest(generate_series(min(batch_date), max(batch_date), INTERVAL 1 DAY)) AS d FROM stg_settlements)
)
SELECT as_at_date, grid.ageing_bucket, count(batch_date) AS failed_settlements, ifnull(sum(gross_gbp), 0) AS gbp_stuck,
       ifnull(sum(gross_gbp * (as_at_date - batch_date)), 0) AS pound_days
FROM grid LEFT JOIN failed_settlements ON as_at_date - batch_date BETWEEN youngest AND oldest
GROUP BY ALL
