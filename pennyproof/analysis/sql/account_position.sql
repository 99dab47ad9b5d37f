WITH ids AS (
    SELECT account_id FROM dim_accounts
    UNION SELECT account_id FROM int_payments_unioned
    UNION SELECT account_id FROM stg_settlements
), paid AS (
    SELECT account_id, source_system, count(*) AS n, sum(amount_gbp) FILTER (currency = 'GBP') AS gbp,
           max(posted_date) AS latest
    FROM int_payments_unioned GROUP BY ALL
), settled AS (
    SELECT account_id, count(*) AS n, count(*) FILTER (NOT is_reconciled) AS failed,
           sum(gross_gbp) FILTER (NOT is_reconciled) AS gbp, max(batch_date) AS latest
    FROM stg_settlements GROUP BY ALL
)
SELECT ids.account_id, ifnull(ids.account_id IN (SELECT account_id FROM dim_accounts), false) AS in_dimension,
       ifnull(card.n, 0) AS card_payments, card.gbp AS card_gbp,
       ifnull(bank.n, 0) AS bank_payments, bank.gbp AS bank_gbp,
       ifnull(settled.n, 0) AS settlements, ifnull(failed, 0) AS failed_settlements, settled.gbp AS gbp_stuck,
       greatest(card.latest, bank.latest, settled.latest) AS last_activity
FROM ids
LEFT JOIN paid AS card ON card.account_id IS NOT DISTINCT FROM ids.account_id AND card.source_system = 'card_acquirer'
LEFT JOIN paid AS bank ON bank.account_id IS NOT DISTINCT FROM ids.account_id AND bank.source_system = 'bank_feed'
LEFT JOIN settled ON settled.account_id IS NOT DISTINCT FROM ids.account_id
