SELECT ifnull(array_to_string(list_sort(list_distinct(reason_codes)), '+'), '') AS code_set,
       count(*) AS settlements, count(*) FILTER (NOT is_reconciled) AS failed,
       ((2000 * failed + settlements) // (2 * settlements) * 0.1)::DECIMAL(4, 1) AS fail_pct,
       sum(gross_gbp) FILTER (NOT is_reconciled) AS gbp_stuck
FROM stg_settlements
GROUP BY code_set
