SELECT ord, check_name, n::VARCHAR AS actual, NULL::VARCHAR AS expected
FROM (VALUES
    (1, 'card rows', (SELECT count(*) FROM raw_card_payments)),
    (2, 'bank rows', (SELECT count(*) FROM raw_bank_payments)),
    (3, 'account rows', (SELECT count(*) FROM raw_accounts)),
    (4, 'settlement rows', (SELECT count(*) FROM raw_settlements)),
    (5, 'currency spellings', (SELECT count(currency) FROM currency_profile)),
    (6, 'padded account_ids', (SELECT count(*) FROM card_defect_rows WHERE defect = 'padded_account')),
    (7, 'orphan accounts', (
        SELECT count(*) FROM raw_card_payments AS sent
        ANTI JOIN raw_accounts AS listed ON listed.account_id = trim(sent.account_id, ' ')
    )),
    (8, 'duplicate txn_ids', (SELECT count(*) FROM ranked_card_copies WHERE place = 2)),
    (9, 'bad negatives', (SELECT count(*) FROM card_defect_rows WHERE defect = 'bad_negative')),
    (10, 'out of range dates', (SELECT count(*) FROM card_defect_rows WHERE defect = 'after_period'))
) AS lines (ord, check_name, n)
