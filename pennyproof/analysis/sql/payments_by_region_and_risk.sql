SELECT grain, if(grain LIKE 'region%', region, NULL) AS region, if(grain LIKE '%band', risk_band, NULL) AS risk_band,
       source_system, status, currency, count(*) AS payments, count(amount_gbp) AS with_amount,
       count(DISTINCT account_id) AS accounts, sum(amount_gbp) AS amount
FROM (SELECT *, unnest(['region_band', 'region', 'band', 'all']) AS grain FROM fct_payments)
GROUP BY ALL
