SELECT * EXCLUDE (payload, delivered_on, doc) REPLACE (trim(account_id, ' ') AS account_id) FROM settlement_fields
