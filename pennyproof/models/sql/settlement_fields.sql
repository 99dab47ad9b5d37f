-- The typed fields of every settlement document, with the account as it was sent.
SELECT payload, delivered_on, doc,
       CASE WHEN json_type(doc, '$.settlement_id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN doc ->> '$.settlement_id' END AS settlement_id,
       CASE WHEN regexp_full_match(doc ->> '$.batch.batch_date', '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(doc ->> '$.batch.batch_date' AS DATE) END AS batch_date,
       CASE WHEN json_type(doc, '$.batch.processor') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN doc ->> '$.batch.processor' END AS processor,
       CASE WHEN json_type(doc, '$.account.id') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN doc ->> '$.account.id' END AS account_id,
       CASE WHEN json_type(doc, '$.account.risk_band') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
            THEN doc ->> '$.account.risk_band' END AS risk_band,
       TRY_CAST(doc ->> '$.amounts.gross' AS DECIMAL(12, 2)) AS gross_gbp,
       TRY_CAST(doc ->> '$.amounts.fees' AS DECIMAL(12, 2)) AS fees_gbp,
       CASE doc ->> '$.reconciled' WHEN 'true' THEN true WHEN 'false' THEN false END AS is_reconciled,
       CASE WHEN json_type(doc, '$.reason_codes') = 'ARRAY' THEN doc ->> '$.reason_codes[*]' END AS reason_codes
FROM (SELECT *, TRY_CAST(payload AS JSON) AS doc FROM raw_settlements)
