-- Percentages are rounded half up in whole numbers here and in the statements beside this one.
SELECT count(*) AS total_settlements, count(*) FILTER (NOT is_reconciled) AS unreconciled,
       ((2000 * unreconciled + total_settlements) // nullif(2 * total_settlements, 0) * 0.1)::DECIMAL(4, 1) AS pct,
       sum(gross_gbp) FILTER (NOT is_reconciled) AS gbp_unreconciled
FROM stg_settlements
