SELECT is_reconciled, reason_code, count(*) AS settlements,
       ((2000 * settlements + whole) // (2 * whole) * 0.1)::DECIMAL(4, 1) AS pct
FROM (
    SELECT is_reconciled, whole, unnest(list_distinct(reason_codes)) AS reason_code
    FROM (SELECT *, count(*) OVER (PARTITION BY is_reconciled) AS whole FROM stg_settlements)
)
WHERE reason_code IS NOT NULL
GROUP BY is_reconciled, reason_code, whole
