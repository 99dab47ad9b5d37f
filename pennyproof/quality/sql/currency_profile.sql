SELECT currency, count(*) AS n FROM raw_card_payments GROUP BY ALL
