-- Every raw payment and settlement under common names.
SELECT 'card' AS feed, delivered_on, posted_date AS record_date, trim(account_id, ' ') AS account_id,
       upper(currency) AS currency, gross_amount::DECIMAL(18, 2) AS amount
FROM raw_card_payments
UNION ALL
SELECT 'bank', delivered_on, value_date, trim(customer_account, ' '), upper(currency_code),
       (amount_minor_units::DECIMAL(30, 0) * 0.01)::DECIMAL(18, 2)
FROM raw_bank_payments
UNION ALL
SELECT 'settlements', delivered_on, batch_date, trim(account_id, ' '), 'GBP', gross_gbp FROM settlement_fields
