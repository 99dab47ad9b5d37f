WITH declared AS (
    SELECT model, unnest(columns) AS column_name, check_name
    FROM (VALUES
        ('stg_accounts', ['account_id'], ['account_id'], ['risk_band']),
        ('stg_card_payments', ['txn_id'], ['txn_id', 'account_id', 'is_unknown_account'], ['currency', 'status']),
        ('stg_bank_payments', ['txn_id'], ['txn_id', 'amount_gbp'], ['status']),
        ('stg_settlements', ['settlement_id'], ['settlement_id', 'is_reconciled'], []),
        ('int_payments_unioned', [], ['txn_id', 'posted_date', 'account_id', 'source_system'],
         ['source_system', 'currency']),
        ('dim_accounts', ['account_id'], ['account_id'], []),
        ('dim_dates', ['date_day'], ['date_day'], []),
        ('fct_payments', [], ['txn_id', 'account_id', 'has_amount'], ['status']),
        ('fct_settlements', ['settlement_id'], ['settlement_id', 'is_reconciled', 'days_outstanding'],
         ['ageing_bucket']),
        ('fct_settlement_reasons', [], [], ['reason_code']),
        ('fct_data_quality_log', ['issue'], ['issue', 'row_count'], ['status'])
    ) AS models (model, "unique", not_null, accepted_values)
    UNPIVOT (columns FOR check_name IN ("unique", not_null, accepted_values))
), found AS (
    SELECT model, column_name, check_name, 0 AS failures FROM declared
    UNION ALL SELECT model, column_name, 'unique', 1 FROM check_unique
    UNION ALL SELECT model, column_name, 'not_null', n FROM check_not_null
    UNION ALL SELECT model, column_name, 'accepted_values', 1 FROM check_accepted_values
    UNION ALL SELECT if(check_name = 'fact_matches_source', 'fct_payments', 'int_payments_unioned'), '*', check_name,
                     if(passed, 0, 1)
              FROM check_row_counts
)
SELECT model, column_name, check_name, sum(failures)::BIGINT AS failures,
       CASE WHEN sum(failures) = 0 THEN 'pass' WHEN column_name = 'amount_gbp' THEN 'warn' ELSE 'error' END AS status
FROM found
GROUP BY model, column_name, check_name
