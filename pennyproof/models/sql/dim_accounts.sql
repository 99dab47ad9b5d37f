SELECT * EXCLUDE (opened_date), opened_date FROM stg_accounts
UNION ALL
VALUES ('UNKNOWN', 'Unmatched account', 'Unknown', 'Unknown', NULL)
