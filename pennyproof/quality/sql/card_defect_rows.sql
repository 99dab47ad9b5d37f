SELECT * FROM (
    SELECT txn_id, posted_date, account_id, gross_amount, currency, status, delivered_on,
           unnest([
               if(copies > 1, 'duplicate_id', NULL),
               if(upper(currency) != currency, 'currency_case', NULL),
               if(account_id LIKE ' %' OR account_id LIKE '% ', 'padded_account', NULL),
               if(listed_id IS NULL, 'unknown_account', NULL),
               if(gross_amount IS NULL, 'missing_amount', NULL),
               if(gross_amount < 0 AND status != 'reversed', 'bad_negative', NULL),
               if(posted_date > DATE '2026-03-31', 'after_period', NULL)
           ]) AS defect
    FROM ranked_card_copies
    LEFT JOIN (SELECT DISTINCT account_id AS listed_id FROM stg_accounts) ON listed_id = trim(account_id, ' ')
)
WHERE defect IS NOT NULL
