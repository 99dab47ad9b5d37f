-- A number is shown by its value, without the ".0" that DuckDB gives to a whole one.
SELECT field.name AS column_name,
       if(json_type(field.sent) = 'DOUBLE', regexp_replace(field.sent, '\.0$', ''), field.sent ->> '$') AS sent_value,
       count(*) AS records, min(delivered_on) AS first_seen, max(delivered_on) AS last_seen
FROM (
    SELECT delivered_on, unnest([
        {name: 'settlement_id', sent: doc -> '$.settlement_id', lost: settlement_id IS NULL},
        {name: 'batch_date', sent: doc -> '$.batch.batch_date', lost: batch_date IS NULL},
        {name: 'processor', sent: doc -> '$.batch.processor', lost: processor IS NULL},
        {name: 'account_id', sent: doc -> '$.account.id', lost: account_id IS NULL},
        {name: 'risk_band', sent: doc -> '$.account.risk_band', lost: risk_band IS NULL},
        {name: 'gross_gbp', sent: doc -> '$.amounts.gross', lost: gross_gbp IS NULL},
        {name: 'fees_gbp', sent: doc -> '$.amounts.fees', lost: fees_gbp IS NULL},
        {name: 'is_reconciled', sent: doc -> '$.reconciled', lost: is_reconciled IS NULL},
        {name: 'reason_codes', sent: doc -> '$.reason_codes', lost: reason_codes IS NULL},
        {name: 'payload', sent: to_json(payload), lost: json_type(doc) IS DISTINCT FROM 'OBJECT'}
    ]) AS field
    FROM settlement_fields
)
WHERE field.lost AND sent_value IS NOT NULL
GROUP BY ALL
