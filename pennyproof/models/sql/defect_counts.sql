-- The figures of the defect register, without its wording.
SELECT sort_order, row_count, gbp_value::DECIMAL(22, 2) AS gbp_value, status
FROM (VALUES
    (1, (SELECT count(*) FROM ranked_card_copies WHERE place = 2), NULL, 'Fixed'),
    (2, (SELECT count(*) FROM raw_card_payments WHERE upper(currency) != currency), NULL, 'Fixed'),
    (3, (SELECT count(*) FROM raw_card_payments WHERE account_id LIKE ' %' OR account_id LIKE '% '), NULL, 'Fixed'),
    (4, (SELECT count(*) FROM fct_payments WHERE is_unknown_account), NULL, 'Accepted'),
    (5, (SELECT count(*) - count(amount_gbp) FROM fct_payments), NULL, 'Accepted'),
    (6, (SELECT count(*) FROM fct_settlements WHERE is_contradictory),
        (SELECT sum(gross_gbp) FROM fct_settlements WHERE is_contradictory), 'Escalated'),
    (7, (SELECT count(*) FROM fct_payments WHERE posted_date > DATE '2026-03-31'), NULL, 'Open')
) AS figures (sort_order, row_count, gbp_value, status)
