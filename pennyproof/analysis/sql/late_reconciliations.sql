WITH outcomes AS (
    SELECT settlement_id, is_reconciled, count(*) AS records, sum(gross_gbp) AS gbp, max(delivered_on) AS last_on,
           first(trim(account_id, ' ') ORDER BY delivered_on DESC, trim(account_id, ' ') DESC) AS last_account
    FROM settlement_fields
    GROUP BY settlement_id, is_reconciled
)
SELECT failed.settlement_id, failed.last_account AS account_id, failed.records AS failed_records,
       failed.gbp AS gbp_overstated, failed.last_on AS last_failed_on, cleared.last_on AS last_reconciled_on
FROM outcomes AS failed
JOIN outcomes AS cleared ON cleared.settlement_id = failed.settlement_id
WHERE NOT failed.is_reconciled AND cleared.is_reconciled AND cleared.last_on >= failed.last_on
