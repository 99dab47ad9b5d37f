SELECT reason_code, count(*) AS n, sum(gross_gbp) AS gbp
FROM fct_settlement_reasons
WHERE NOT is_reconciled
GROUP BY ALL
