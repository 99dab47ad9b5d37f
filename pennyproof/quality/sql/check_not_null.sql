SELECT model, cell.key AS column_name, record_id, count(*) AS n,
       if(cell.key = 'amount_gbp', 'warn', 'error') AS severity
FROM (
    SELECT model, record_id, unnest(map_entries(cells)) AS cell
    FROM (
        SELECT 'stg_card_payments', txn_id,
               MAP {'txn_id': txn_id, 'account_id': account_id, 'is_unknown_account': is_unknown_account::VARCHAR}
        FROM stg_card_payments
        UNION ALL
        SELECT 'stg_bank_payments', txn_id, MAP {'txn_id': txn_id, 'amount_gbp': amount_gbp::VARCHAR}
        FROM stg_bank_payments
        UNION ALL
        SELECT 'stg_accounts', account_id, MAP {'account_id': account_id} FROM stg_accounts
        UNION ALL
        SELECT 'dim_accounts', account_id, MAP {'account_id': account_id} FROM dim_accounts
        UNION ALL
        SELECT 'stg_settlements', settlement_id,
               MAP {'settlement_id': settlement_id, 'is_reconciled': is_reconciled::VARCHAR}
        FROM stg_settlements
        UNION ALL
        SELECT 'int_payments_unioned', txn_id,
               MAP {'txn_id': txn_id, 'posted_date': posted_date::VARCHAR, 'account_id': account_id,
                    'source_system': source_system}
        FROM int_payments_unioned
        UNION ALL
        SELECT 'fct_payments', txn_id,
               MAP {'txn_id': txn_id, 'account_id': account_id, 'has_amount': has_amount::VARCHAR}
        FROM fct_payments
        UNION ALL
        SELECT 'dim_dates', date_day::VARCHAR, MAP {'date_day': date_day::VARCHAR} FROM dim_dates
        UNION ALL
        SELECT 'fct_settlements', settlement_id,
               MAP {'settlement_id': settlement_id, 'is_reconciled': is_reconciled::VARCHAR,
                    'days_outstanding': days_outstanding::VARCHAR}
        FROM fct_settlements
    ) AS checked (model, record_id, cells)
)
WHERE cell.value IS NULL
GROUP BY ALL
