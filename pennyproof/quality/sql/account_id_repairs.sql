SELECT orphans.*, min(account_id) AS suggested_account_id
FROM orphan_account_exposure AS orphans
JOIN stg_accounts
    ON upper(regexp_replace(account_id, '[\s\pZ\p{Cf}]', '', 'g'))
     = nullif(upper(regexp_replace(account_ref, '[\s\pZ\p{Cf}]', '', 'g')), '')
GROUP BY ALL
HAVING count(DISTINCT account_id) = 1
