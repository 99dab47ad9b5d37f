SELECT model, layer, if(layer = 'marts', 'table', 'view') AS stored_as, row_count, count(*) AS checks,
       count(*) FILTER (status = 'warn') AS warnings, count(*) FILTER (status = 'error') AS errors,
       NOT EXISTS (SELECT 1 FROM check_report WHERE status = 'error') AS build_ok
FROM (
    SELECT 'stg_accounts', 'staging', count(*) FROM stg_accounts
    UNION ALL SELECT 'stg_card_payments', 'staging', count(*) FROM stg_card_payments
    UNION ALL SELECT 'stg_bank_payments', 'staging', count(*) FROM stg_bank_payments
    UNION ALL SELECT 'stg_settlements', 'staging', count(*) FROM stg_settlements
    UNION ALL SELECT 'int_payments_unioned', 'staging', count(*) FROM int_payments_unioned
    UNION ALL SELECT 'dim_accounts', 'marts', count(*) FROM dim_accounts
    UNION ALL SELECT 'dim_dates', 'marts', count(*) FROM dim_dates
    UNION ALL SELECT 'fct_payments', 'marts', count(*) FROM fct_payments
    UNION ALL SELECT 'fct_settlements', 'marts', count(*) FROM fct_settlements
    UNION ALL SELECT 'fct_settlement_reasons', 'marts', count(*) FROM fct_settlement_reasons
    UNION ALL SELECT 'fct_data_quality_log', 'marts', count(*) FROM defect_counts
) AS models (model, layer, row_count)
JOIN check_report USING (model)
GROUP BY model, layer, row_count
