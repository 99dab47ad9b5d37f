-- Surplus copies are worked out from the account list, not by subtraction, so the bridge is really tested.
WITH listings AS (
    SELECT account_id, count(*) AS n FROM dim_accounts GROUP BY ALL
), staged_listings AS (
    SELECT account_id, count(*) AS n FROM stg_accounts GROUP BY ALL
), entries (source_system, currency, step, copies, amount) AS (
    SELECT 'card_acquirer', upper(currency), 'raw', 1, gross_amount::DECIMAL(24, 2) FROM raw_card_payments
    UNION ALL SELECT 'bank_feed', currency, 'raw', 1, amount_gbp FROM stg_bank_payments
    UNION ALL SELECT 'card_acquirer', upper(currency), 'dropped', 1, gross_amount
              FROM ranked_card_copies WHERE place > 1
    UNION ALL SELECT 'card_acquirer', upper(currency), 'added', ifnull(staged.n, 1) * listings.n - 1, gross_amount
              FROM ranked_card_copies AS sent
              LEFT JOIN staged_listings AS staged ON staged.account_id = trim(sent.account_id, ' ')
              JOIN listings ON listings.account_id = ifnull(staged.account_id, 'UNKNOWN')
              WHERE place = 1
    UNION ALL SELECT 'bank_feed', currency, 'added', n - 1, amount_gbp
              FROM stg_bank_payments JOIN listings USING (account_id)
    UNION ALL SELECT source_system, currency, 'fact', 1, amount_gbp FROM fct_payments
)
SELECT source_system, currency,
       sum(if(step = 'raw', copies, 0))::BIGINT AS raw_rows,
       sum(if(step = 'raw', ifnull(copies * amount, 0), 0)) AS raw_amount,
       sum(if(step = 'dropped', copies, 0))::BIGINT AS dropped_rows,
       sum(if(step = 'dropped', ifnull(copies * amount, 0), 0)) AS dropped_amount,
       sum(if(step = 'added', copies, 0))::BIGINT AS added_rows,
       sum(if(step = 'added', ifnull(copies * amount, 0), 0)) AS added_amount,
       sum(if(step = 'fact', copies, 0))::BIGINT AS fact_rows,
       sum(if(step = 'fact', ifnull(copies * amount, 0), 0)) AS fact_amount
FROM entries
GROUP BY ALL
