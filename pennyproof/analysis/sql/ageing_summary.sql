WITH grid AS (
    SELECT *, unnest(['Reconciled', '0-7 days', '8-30 days', '31+ days']) AS ageing_bucket
    FROM (SELECT DISTINCT false AS all_processors, processor FROM fct_settlements UNION ALL SELECT true, NULL)
)
SELECT grid.*, count(fact.ageing_bucket) AS settlements, count(DISTINCT account_id) AS accounts,
       ifnull(sum(gross_gbp), 0) AS gross_gbp
FROM grid
LEFT JOIN fct_settlements AS fact
    ON fact.ageing_bucket = grid.ageing_bucket
    AND (all_processors OR fact.processor IS NOT DISTINCT FROM grid.processor)
GROUP BY ALL
