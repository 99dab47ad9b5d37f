SELECT processor, count(*) AS total, count(*) FILTER (NOT is_reconciled) AS failed,
       ((2000 * failed + total) // (2 * total) * 0.1)::DECIMAL(4, 1) AS fail_pct
FROM stg_settlements
GROUP BY processor
