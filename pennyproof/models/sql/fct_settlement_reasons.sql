SELECT settlement_id, batch_date, account_id, is_reconciled, ageing_bucket, gross_gbp,
       unnest(reason_codes) AS reason_code
FROM fct_settlements
