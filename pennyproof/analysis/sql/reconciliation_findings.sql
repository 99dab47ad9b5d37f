WITH outcomes AS (
    SELECT count(*) FILTER (NOT is_reconciled) AS all_failed, count(*) FILTER (is_reconciled) AS all_reconciled
    FROM stg_settlements
), widest AS (
    SELECT reason_code,
           sum(settlements * if(is_reconciled, -all_failed, all_reconciled)) AS numerator,
           100 * numerator / (all_failed * all_reconciled) AS gap
    FROM reason_prevalence JOIN outcomes ON is_reconciled IS NOT NULL AND all_failed * all_reconciled > 0
    GROUP BY reason_code, all_failed, all_reconciled
    ORDER BY abs(numerator) DESC, reason_code
    LIMIT 1
)
SELECT (SELECT unreconciled FROM unreconciled_headline) AS unreconciled,
       (SELECT gbp_unreconciled FROM unreconciled_headline) AS gbp_unreconciled,
       accounts, top1_pct, top20_pct,
       EXISTS (SELECT 1 FROM processor_z_test WHERE is_significant) AS processors_differ,
       (SELECT reason_code FROM widest) AS widest_code, (SELECT gap FROM widest) AS widest_gap,
       (SELECT pct FROM contradictory_settlements) AS contradictory_pct
FROM account_concentration
