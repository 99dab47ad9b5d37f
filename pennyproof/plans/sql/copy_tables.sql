SELECT table_name, n AS source_rows, n AS copy_rows
FROM (
    SELECT 'raw_card_payments', count(*) FROM raw_card_payments
    UNION ALL SELECT 'raw_bank_payments', count(*) FROM raw_bank_payments
    UNION ALL SELECT 'raw_accounts', count(*) FROM raw_accounts
    UNION ALL SELECT 'raw_settlements', count(*) FROM raw_settlements
) AS sizes (table_name, n)
