WITH log AS (
    SELECT version_id, committed_at, row_number() OVER (ORDER BY committed_at, version_id) AS place
    FROM account_versions
), listed AS (
    SELECT trim(account_id, ' ') AS id, place,
           {'name': account_name, 'region': region, 'band': risk_band, 'opened': opened_date} AS details
    FROM account_version_rows JOIN log USING (version_id)
    WHERE account_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, place ORDER BY risk_band, region, account_name, opened_date) = 1
), marked AS (
    SELECT *, lag(place) OVER own IS DISTINCT FROM place - 1 OR lag(details) OVER own IS DISTINCT FROM details AS opens
    FROM listed WINDOW own AS (PARTITION BY id ORDER BY place)
), runs AS (
    SELECT id, any_value(details) AS details, min(place) AS first_place, max(place) AS last_place
    FROM (SELECT *, count_if(opens) OVER (PARTITION BY id ORDER BY place) AS run FROM marked)
    GROUP BY id, run
)
SELECT id AS account_id, opening.version_id AS from_version, details.name AS account_name, details.region AS region,
       details.band AS risk_band, details.opened AS opened_date, opening.committed_at AS valid_from,
       closing.committed_at AS valid_to, closing.place IS NULL AS is_current
FROM runs
JOIN log AS opening ON opening.place = first_place
LEFT JOIN log AS closing ON closing.place = last_place + 1
