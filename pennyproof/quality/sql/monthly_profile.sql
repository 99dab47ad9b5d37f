SELECT make_date(year(posted_date), month(posted_date), 1) AS mth, count(*) AS n FROM raw_card_payments GROUP BY ALL
