-- The fact is rebuilt in full from the corrected feeds.
WITH factors AS (
    SELECT feed, delivered_on, if(median_amount < overall_median, 100, 0.01)::DECIMAL(5, 2) AS factor
    FROM unit_shift_check WHERE is_suspect
), kept AS (
    SELECT sent.*, TRY_CAST(round(gross_amount::DECIMAL(30, 2) * ifnull(factor, 1.00), 2) AS DECIMAL(12, 2)) AS amount
    FROM raw_card_payments AS sent LEFT JOIN factors ON feed = 'card' AND factors.delivered_on = sent.delivered_on
    QUALIFY 1 = row_number() OVER (
        PARTITION BY txn_id ORDER BY posted_date, amount, account_id, merchant_name, currency, channel, status
    )
), staged AS (
    SELECT 'card_acquirer' AS source_system, posted_date, upper(currency) AS currency, amount,
           ifnull(listed.account_id, 'UNKNOWN') AS account_id
    FROM kept LEFT JOIN stg_accounts AS listed ON listed.account_id = trim(kept.account_id, ' ')
    UNION ALL
    SELECT 'bank_feed', value_date, upper(currency_code),
           TRY_CAST(round(amount_minor_units::DECIMAL(28, 0) * ifnull(factor, 1.00)) * 0.01 AS DECIMAL(18, 2)),
           trim(customer_account, ' ')
    FROM raw_bank_payments AS sent LEFT JOIN factors ON feed = 'bank' AND factors.delivered_on = sent.delivered_on
), sides AS (
    SELECT true AS repaired, source_system, posted_date, currency, amount
    FROM staged LEFT JOIN dim_accounts USING (account_id)
    UNION ALL
    SELECT false, source_system, posted_date, currency, amount_gbp FROM fct_payments
)
SELECT source_system, posted_date, currency,
       count_if(NOT repaired) AS payments_before, count_if(repaired) AS payments_after,
       ifnull(sum(amount) FILTER (NOT repaired), 0) AS amount_before,
       ifnull(sum(amount) FILTER (repaired), 0) AS amount_after
FROM sides
GROUP BY ALL
