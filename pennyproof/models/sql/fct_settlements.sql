SELECT *,
       CASE WHEN is_reconciled THEN 'Reconciled'
            WHEN days_outstanding BETWEEN 0 AND 7 THEN '0-7 days'
            WHEN days_outstanding BETWEEN 8 AND 30 THEN '8-30 days'
            ELSE '31+ days' END AS ageing_bucket,
       is_reconciled = false AND list_contains(reason_codes, 'OK') AS is_contradictory
FROM (SELECT *, (max(batch_date) OVER () - batch_date)::INT AS days_outstanding FROM stg_settlements)
