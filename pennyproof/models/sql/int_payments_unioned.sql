SELECT * REPLACE (amount_gbp::DECIMAL(18, 2) AS amount_gbp), 'card_acquirer' AS source_system FROM stg_card_payments
UNION ALL BY NAME
SELECT *, false AS is_unknown_account, 'bank_feed' AS source_system FROM stg_bank_payments
