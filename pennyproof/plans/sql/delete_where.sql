SELECT * FROM raw_accounts WHERE region IS DISTINCT FROM 'Scotland'
