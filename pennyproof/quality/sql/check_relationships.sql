SELECT model, column_name, bad_value, parent_model, count(*) AS n
FROM (
    SELECT 'fct_payments', 'account_id', account_id, 'dim_accounts'
    FROM fct_payments ANTI JOIN dim_accounts USING (account_id)
    UNION ALL
    SELECT 'fct_settlements', 'account_id', account_id, 'dim_accounts'
    FROM fct_settlements ANTI JOIN dim_accounts USING (account_id)
    UNION ALL
    SELECT 'fct_payments', 'posted_date', posted_date::VARCHAR, 'dim_dates'
    FROM fct_payments ANTI JOIN dim_dates ON date_day = posted_date
) AS orphans (model, column_name, bad_value, parent_model)
WHERE bad_value IS NOT NULL
GROUP BY ALL
