SELECT feed, account_id AS account_ref, currency, count(*) AS records, sum(amount) AS amount,
       min(record_date) AS first_date, max(record_date) AS last_date
FROM records_as_sent ANTI JOIN stg_accounts USING (account_id)
GROUP BY ALL
