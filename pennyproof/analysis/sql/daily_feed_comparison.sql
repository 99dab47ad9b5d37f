WITH dated AS (
    SELECT *, source_system = 'card_acquirer' AS is_card FROM int_payments_unioned WHERE posted_date IS NOT NULL
), grid AS (
    SELECT date_day, unnest((SELECT list(DISTINCT currency) FROM dated)) AS currency FROM dim_dates
), totals AS (
    SELECT date_day, grid.currency, count(*) FILTER (is_card) AS card_payments,
           count(*) FILTER (NOT is_card) AS bank_payments,
           ifnull(sum(amount_gbp) FILTER (is_card), 0) AS card_amount,
           ifnull(sum(amount_gbp) FILTER (NOT is_card), 0) AS bank_amount
    FROM grid LEFT JOIN dated ON posted_date = date_day AND dated.currency IS NOT DISTINCT FROM grid.currency
    GROUP BY ALL
)
SELECT *, card_amount - bank_amount AS gap,
       sum(card_amount - bank_amount) OVER (PARTITION BY currency ORDER BY date_day) AS running_gap
FROM totals
