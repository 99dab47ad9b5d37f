-- Every raw card row with its place among the copies of its transaction. DuckDB sorts nulls last.
SELECT *,
       count(*) OVER (PARTITION BY txn_id) AS copies,
       row_number() OVER (
           PARTITION BY txn_id
           ORDER BY posted_date, gross_amount, account_id, merchant_name, currency, channel, status, delivered_on
       ) AS place
FROM raw_card_payments
