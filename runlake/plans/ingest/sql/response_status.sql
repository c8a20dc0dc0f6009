-- with: landed_pages
SELECT response_id, entity, page, fetched_at,
       CASE WHEN json IS NULL THEN 'Error: invalid JSON'
            WHEN json_type(json, '$.error') IS NULL THEN 'Success'
            WHEN json_type(json, '$.error') IN ('OBJECT', 'ARRAY') THEN 'Error: ' || json_normalize(json -> 'error')
            ELSE 'Error: ' || (json ->> 'error')
       END AS status
FROM source_pages
