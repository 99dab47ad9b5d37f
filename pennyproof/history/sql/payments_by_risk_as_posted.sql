WITH versioned AS (
    SELECT *, (
        SELECT version_id FROM account_versions
        WHERE epoch_us(committed_at) <= epoch_us(posted_date::TIMESTAMP)
        ORDER BY committed_at DESC, version_id DESC
        LIMIT 1
    ) AS version_then
    FROM int_payments_unioned
)
SELECT band_then, band_now, currency, count(*) AS payments, sum(amount_gbp) AS amount
FROM (
    SELECT currency, amount_gbp,
           (SELECT min(risk_band) FROM account_version_rows AS past
            WHERE past.version_id = version_then AND trim(past.account_id, ' ') = versioned.account_id) AS band_then,
           (SELECT min(risk_band) FROM stg_accounts WHERE stg_accounts.account_id = versioned.account_id) AS band_now
    FROM versioned
)
GROUP BY ALL
