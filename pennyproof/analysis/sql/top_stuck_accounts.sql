SELECT account_id, risk_band, count(*) AS failed_settlements, sum(gross_gbp) AS gbp_stuck
FROM settlement_fields
WHERE NOT is_reconciled
GROUP BY ALL
ORDER BY gbp_stuck DESC NULLS LAST, account_id, risk_band
LIMIT 20
