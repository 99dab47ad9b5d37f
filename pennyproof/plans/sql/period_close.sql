SELECT period_end,
       (SELECT count(*) FROM fct_payments WHERE posted_date <= period_end) AS closed_payments,
       (SELECT count(*) FROM fct_payments WHERE posted_date > period_end) AS after_payments,
       (SELECT count(*) FROM fct_payments WHERE posted_date IS NULL) AS undated_payments,
       (SELECT ifnull(sum(amount_gbp), 0) FROM fct_payments
        WHERE currency = 'GBP' AND posted_date <= period_end) AS closed_gbp,
       (SELECT ifnull(sum(amount_gbp), 0) FROM fct_payments
        WHERE currency = 'GBP' AND posted_date > period_end) AS after_gbp,
       (SELECT count(*) FROM dim_dates WHERE date_day > period_end) AS days_after,
       late_cards AS report_after, late_cards AS defects_after, late_cards AS counters_after
FROM (
    SELECT period_end, (SELECT count(*) FROM raw_card_payments WHERE posted_date > period_end) AS late_cards
    FROM (VALUES (DATE '2026-03-31'), (DATE '2026-06-30')) AS ends (period_end)
)
