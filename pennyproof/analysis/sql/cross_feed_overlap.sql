WITH per_source AS (
    SELECT source_system, account_id, posted_date, currency, amount_gbp, count(*) AS n
    FROM int_payments_unioned WHERE NOT is_unknown_account GROUP BY ALL
)
SELECT account_id, posted_date, currency, amount_gbp, card.n AS card_rows, bank.n AS bank_rows,
       (amount_gbp::DECIMAL(24, 2) * least(card.n, bank.n))::DECIMAL(38, 2) AS overlap_amount
FROM per_source AS card JOIN per_source AS bank USING (account_id, posted_date, currency, amount_gbp)
WHERE card.source_system = 'card_acquirer' AND bank.source_system = 'bank_feed'
