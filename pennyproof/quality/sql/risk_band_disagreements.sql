SELECT account_id, list_min(bands) AS listed_band, risk_band AS stated_band, count(*) AS settlements,
       sum(gross_gbp) AS gross_gbp
FROM stg_settlements
JOIN (SELECT account_id, list(risk_band) AS bands FROM stg_accounts WHERE risk_band IS NOT NULL GROUP BY ALL)
    USING (account_id)
WHERE NOT list_contains(bands, risk_band)
GROUP BY ALL
