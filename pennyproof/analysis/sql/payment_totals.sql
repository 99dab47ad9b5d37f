SELECT period_kind, period_label, currency, count(*) AS payments, count(amount_gbp) AS with_amount,
       sum(amount_gbp) AS amount
FROM (
    SELECT currency, amount_gbp, unnest(['month', 'quarter', 'weekday']) AS period_kind,
           unnest([strftime(posted_date, '%Y-%m'), strftime(posted_date, '%Y-Q') || quarter(posted_date),
                   strftime(posted_date, '%a')]) AS period_label
    FROM fct_payments
)
GROUP BY ALL
