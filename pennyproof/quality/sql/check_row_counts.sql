SELECT *, model_rows = source_rows AS passed
FROM (VALUES
    ('fact_matches_source', (SELECT count(*) FROM fct_payments), (SELECT count(*) FROM int_payments_unioned)),
    ('union_did_not_fan_out', (SELECT count(*) FROM int_payments_unioned),
     (SELECT count(*) FROM stg_card_payments) + (SELECT count(*) FROM stg_bank_payments))
) AS compared (check_name, model_rows, source_rows)
