SELECT is_reconciled AS reconciled, reason_code, count(*) AS n,
       ((2000 * n + whole) // (2 * whole) * 0.1)::DECIMAL(4, 1) AS pct_of_group
FROM (SELECT *, count(*) OVER (PARTITION BY is_reconciled) AS whole FROM fct_settlement_reasons)
GROUP BY is_reconciled, reason_code, whole
