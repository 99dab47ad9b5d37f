WITH observed AS (
    SELECT factor, level, count(*) FILTER (is_reconciled) AS good, count(*) FILTER (NOT is_reconciled) AS bad
    FROM (
        SELECT is_reconciled, unnest(['processor', 'account_id', 'risk_band', 'batch_date']) AS factor,
               unnest([processor, account_id, risk_band, batch_date::VARCHAR]) AS level
        FROM stg_settlements WHERE is_reconciled IS NOT NULL
    )
    GROUP BY ALL
), expected AS (
    SELECT *, (good + bad) * sum(good) OVER whole / sum(good + bad) OVER whole AS expected_good,
              (good + bad) * sum(bad) OVER whole / sum(good + bad) OVER whole AS expected_bad
    FROM observed
    WINDOW whole AS (PARTITION BY factor)
)
SELECT factor, count(good) AS levels,
       if(levels > 1, sum((good - expected_good) ** 2 / nullif(expected_good, 0)
                          + (bad - expected_bad) ** 2 / nullif(expected_bad, 0)), NULL) AS chi_square,
       if(chi_square IS NULL, NULL, levels - 1) AS degrees_of_freedom,
       sqrt(chi_square / sum(good + bad)) AS cramers_v
FROM (SELECT unnest(['processor', 'account_id', 'risk_band', 'batch_date']) AS factor) LEFT JOIN expected USING (factor)
GROUP BY factor
