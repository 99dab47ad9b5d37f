SELECT txn_id, posted_date,
       ifnull(listed.account_id, 'UNKNOWN') AS account_id,
       listed.account_id IS NULL AS is_unknown_account,
       merchant_name, gross_amount AS amount_gbp, upper(currency) AS currency, channel, status
FROM ranked_card_copies AS sent
LEFT JOIN stg_accounts AS listed ON listed.account_id = trim(sent.account_id, ' ')
WHERE place = 1
