SELECT * REPLACE (trim(account_id, ' ') AS account_id) FROM raw_accounts
