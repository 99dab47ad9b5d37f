-- The fact is rebuilt for every month's closing day, and once more with no closing day.
WITH closings AS (
    SELECT DISTINCT last_day(posted_date) + 1 AS closing
    FROM (SELECT posted_date FROM raw_card_payments UNION SELECT value_date FROM raw_bank_payments UNION SELECT NULL)
), kept AS (
    SELECT * FROM raw_card_payments JOIN closings ON closing IS NULL OR delivered_on <= closing
    QUALIFY 1 = row_number() OVER (
        PARTITION BY closing, txn_id
        ORDER BY posted_date, gross_amount, account_id, merchant_name, currency, channel, status
    )
), staged AS (
    SELECT closing, 'card_acquirer' AS source_system, txn_id, posted_date,
           ifnull(listed.account_id, 'UNKNOWN') AS account_id, listed.account_id IS NULL AS is_unknown,
           merchant_name, gross_amount AS amount, upper(currency) AS currency, channel, status
    FROM kept LEFT JOIN stg_accounts AS listed ON listed.account_id = trim(kept.account_id, ' ')
    UNION ALL
    SELECT closing, 'bank_feed', transaction_reference, value_date, trim(customer_account, ' '), false, counterparty,
           amount_minor_units::DECIMAL(30, 0) * 0.01, upper(currency_code), transaction_type, settlement_status
    FROM raw_bank_payments JOIN closings ON closing IS NULL OR delivered_on <= closing
), facts AS (
    SELECT staged.*, region, risk_band
    FROM staged LEFT JOIN dim_accounts USING (account_id) WHERE posted_date IS NOT NULL
), at_close AS (
    SELECT * EXCLUDE (closing) FROM facts WHERE closing = last_day(posted_date) + 1
), today AS (
    SELECT * EXCLUDE (closing) FROM facts WHERE closing IS NULL
), kinds AS (
    SELECT 'reported' AS kind, * FROM at_close
    UNION ALL SELECT 'current', * FROM today
    UNION ALL SELECT 'added', * FROM (FROM today EXCEPT ALL FROM at_close)
    UNION ALL SELECT 'removed', * FROM (FROM at_close EXCEPT ALL FROM today)
)
SELECT date_trunc('month', posted_date)::DATE AS month_start, source_system, currency,
       count_if(kind = 'reported') AS reported_rows,
       ifnull(sum(amount) FILTER (kind = 'reported'), 0) AS reported_amount,
       count_if(kind = 'added') AS added_rows,
       ifnull(sum(amount) FILTER (kind = 'added'), 0) AS added_amount,
       count_if(kind = 'removed') AS removed_rows,
       ifnull(sum(amount) FILTER (kind = 'removed'), 0) AS removed_amount,
       count_if(kind = 'current') AS current_rows,
       ifnull(sum(amount) FILTER (kind = 'current'), 0) AS current_amount
FROM kinds
GROUP BY ALL
