-- with: landed_pages, records, typed_records
WITH members AS (
    SELECT entity, fetched_at, unnest(json_keys(record)) AS json_key, unnest(json_type(record, '$.*')) AS kind
    FROM records
    WHERE entity IN (SELECT entity FROM table_columns) AND json_type(record) = 'OBJECT'
)
SELECT entity, json_key,
       CASE WHEN members.kind = 'VARCHAR' THEN 'string'
            WHEN members.kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(members.kind) END AS json_type,
       column_name IS NOT NULL AS known, count(*) AS records, min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM members LEFT JOIN table_columns USING (entity, json_key)
GROUP BY ALL
