WITH RECURSIVE documents AS MATERIALIZED (
    SELECT row_number() OVER () AS id, delivered_on, TRY_CAST(payload AS JSON) AS doc FROM raw_settlements
), nodes AS (
    SELECT id, delivered_on, '$' AS json_path, doc AS node FROM documents
    UNION ALL
    SELECT id, delivered_on, json_path || ifnull('.' || name, '[]'), child
    FROM (
        SELECT *, unnest(json_keys(node)) AS name,
               unnest(if(json_type(node) = 'OBJECT', json_extract(node, '$.*'), json_extract(node, '$[*]'))) AS child
        FROM nodes
        WHERE json_type(node) IN ('OBJECT', 'ARRAY')
    )
)
SELECT json_path,
       CASE WHEN node IS NULL THEN 'invalid'
            WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(node)) END AS json_type,
       count(DISTINCT id) AS payloads, min(delivered_on) AS first_seen, max(delivered_on) AS last_seen
FROM nodes
GROUP BY ALL
