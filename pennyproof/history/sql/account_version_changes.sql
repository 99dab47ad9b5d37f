WITH steps AS (
    SELECT version_id, lag(version_id) OVER (ORDER BY committed_at, version_id) AS previous_id FROM account_versions
), contents_after AS (
    SELECT * FROM account_version_rows SEMI JOIN steps USING (version_id)
), contents_before AS (
    SELECT earlier.* REPLACE (steps.version_id AS version_id)
    FROM steps JOIN account_version_rows AS earlier ON earlier.version_id = previous_id
)
SELECT *, count(*) AS copies_delta FROM (FROM contents_after EXCEPT ALL FROM contents_before) GROUP BY ALL
UNION ALL
SELECT *, -count(*) FROM (FROM contents_before EXCEPT ALL FROM contents_after) GROUP BY ALL
