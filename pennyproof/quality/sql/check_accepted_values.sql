SELECT model, column_name, bad_value, count(*) AS n
FROM (
    SELECT 'stg_card_payments', 'currency', currency, ['GBP', 'EUR', 'USD'] FROM stg_card_payments
    UNION ALL SELECT 'int_payments_unioned', 'currency', currency, ['GBP', 'EUR', 'USD'] FROM int_payments_unioned
    UNION ALL SELECT 'stg_card_payments', 'status', status, ['settled', 'pending', 'failed', 'reversed']
              FROM stg_card_payments
    UNION ALL SELECT 'fct_payments', 'status', status, ['settled', 'pending', 'failed', 'reversed'] FROM fct_payments
    UNION ALL SELECT 'stg_bank_payments', 'status', status, ['settled', 'pending', 'failed'] FROM stg_bank_payments
    UNION ALL SELECT 'stg_accounts', 'risk_band', risk_band, ['A', 'B', 'C'] FROM stg_accounts
    UNION ALL SELECT 'int_payments_unioned', 'source_system', source_system, ['card_acquirer', 'bank_feed']
              FROM int_payments_unioned
    UNION ALL SELECT 'fct_settlements', 'ageing_bucket', ageing_bucket,
                     ['Reconciled', '0-7 days', '8-30 days', '31+ days']
              FROM fct_settlements
    UNION ALL SELECT 'fct_settlement_reasons', 'reason_code', reason_code,
                     ['OK', 'PARTIAL', 'DUP_REF', 'FX_LAG', 'ZERO_DEST_BAL']
              FROM fct_settlement_reasons
) AS checked (model, column_name, bad_value, allowed)
WHERE NOT list_contains(allowed, bad_value)
GROUP BY ALL
