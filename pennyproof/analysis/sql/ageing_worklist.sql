SELECT ageing_bucket,
       row_number() OVER (
           PARTITION BY ageing_bucket
           ORDER BY days_outstanding DESC NULLS LAST, gross_gbp DESC NULLS LAST, settlement_id, account_id
       ) AS queue_order,
       settlement_id, account_id, days_outstanding, gross_gbp
FROM failed_settlements
