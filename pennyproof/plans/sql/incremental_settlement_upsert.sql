WITH kept AS (
    SELECT *, count(*) OVER (PARTITION BY settlement_id) AS times_sent
    FROM settlement_fields
    WHERE settlement_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY settlement_id ORDER BY delivered_on DESC, payload DESC) = 1
)
SELECT settlement_id, batch_date, processor, trim(account_id, ' ') AS account_id, risk_band, gross_gbp, fees_gbp,
       is_reconciled, reason_codes, days_outstanding,
       CASE WHEN is_reconciled THEN 'Reconciled'
            WHEN days_outstanding BETWEEN 0 AND 7 THEN '0-7 days'
            WHEN days_outstanding BETWEEN 8 AND 30 THEN '8-30 days'
            ELSE '31+ days' END AS ageing_bucket,
       is_reconciled = false AND list_contains(reason_codes, 'OK') AS is_contradictory, delivered_on, times_sent
FROM (SELECT *, (max(batch_date) OVER () - batch_date)::INT AS days_outstanding FROM kept)
