SELECT account_id, count(*) AS failed_settlements, sum(gross_gbp) AS gbp_stuck,
       sum(gross_gbp::DECIMAL(24, 2) * days_outstanding) AS pound_days,
       row_number() OVER (ORDER BY sum(gross_gbp) DESC NULLS LAST, account_id) AS chase_order
FROM failed_settlements
GROUP BY account_id
