SELECT model, column_name, bad_value, count(*) AS n
FROM (
    SELECT 'stg_card_payments', 'txn_id', txn_id FROM stg_card_payments
    UNION ALL SELECT 'stg_bank_payments', 'txn_id', txn_id FROM stg_bank_payments
    UNION ALL SELECT 'stg_accounts', 'account_id', account_id FROM stg_accounts
    UNION ALL SELECT 'dim_accounts', 'account_id', account_id FROM dim_accounts
    UNION ALL SELECT 'stg_settlements', 'settlement_id', settlement_id FROM stg_settlements
    UNION ALL SELECT 'fct_settlements', 'settlement_id', settlement_id FROM fct_settlements
    UNION ALL SELECT 'dim_dates', 'date_day', date_day::VARCHAR FROM dim_dates
) AS checked (model, column_name, bad_value)
WHERE bad_value IS NOT NULL
GROUP BY ALL
HAVING n > 1
