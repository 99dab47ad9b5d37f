WITH sizes AS (
    SELECT feed, delivered_on, abs(amount) AS size FROM records_as_sent WHERE feed != 'settlements' AND amount != 0
)
SELECT feed, delivered_on, count(*) AS amounts, list_sort(list(size))[(count(*) + 1) // 2] AS median_amount,
       any_value(overall) AS overall_median,
       median_amount >= 10 * overall_median::DECIMAL(24, 2)
           OR overall_median >= 10 * median_amount::DECIMAL(24, 2) AS is_suspect
FROM (SELECT *, (SELECT list_sort(list(size))[(count(*) + 1) // 2] FROM sizes) AS overall FROM sizes)
GROUP BY feed, delivered_on
