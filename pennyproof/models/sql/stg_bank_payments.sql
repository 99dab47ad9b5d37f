SELECT transaction_reference AS txn_id, value_date AS posted_date, trim(customer_account, ' ') AS account_id,
       counterparty AS merchant_name, CAST(amount_minor_units::DECIMAL(30, 0) * 0.01 AS DECIMAL(18, 2)) AS amount_gbp,
       upper(currency_code) AS currency, lower(transaction_type) AS channel, meanings.status
FROM raw_bank_payments
LEFT JOIN (VALUES ('SETTLED', 'settled'), ('UNSETTLED', 'pending'), ('RETURNED', 'failed'))
    AS meanings (settlement_status, status) USING (settlement_status)
