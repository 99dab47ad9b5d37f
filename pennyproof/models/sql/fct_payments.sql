SELECT txn_id, posted_date, account_id, is_unknown_account, merchant_name, amount_gbp,
       amount_gbp IS NOT NULL AS has_amount, currency, channel, status, source_system, region, risk_band
FROM int_payments_unioned
LEFT JOIN dim_accounts USING (account_id)
