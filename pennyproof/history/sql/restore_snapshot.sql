WITH versions AS (
    SELECT version_id, version_id AS rows_of, NULL::BIGINT AS restored_from, committed_at FROM account_versions
    UNION ALL
    SELECT (SELECT max(version_id) + 1 FROM account_versions), version_id, version_id, NULL
    FROM version_five_minutes_back
)
SELECT versions.version_id, count(stored.version_id) AS row_count, count(DISTINCT account_id) AS account_ids,
       restored_from,
       row_number() OVER (ORDER BY committed_at DESC NULLS FIRST, versions.version_id DESC) = 1 AS is_current
FROM versions LEFT JOIN account_version_rows AS stored ON stored.version_id = rows_of
GROUP BY versions.version_id, restored_from, committed_at
