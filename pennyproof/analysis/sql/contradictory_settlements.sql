SELECT count(*) AS failed, count(*) FILTER (is_contradictory) AS tagged_ok_but_failed,
       sum(gross_gbp) FILTER (is_contradictory) AS gbp,
       ((2000 * tagged_ok_but_failed + failed) // nullif(2 * failed, 0) * 0.1)::DECIMAL(4, 1) AS pct
FROM failed_settlements
