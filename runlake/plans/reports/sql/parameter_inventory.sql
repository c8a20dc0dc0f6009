WITH RECURSIVE nodes AS (
    SELECT id, integration, column_name, '$' AS path, try_cast(text AS JSON) AS value
    FROM (UNPIVOT task_runs ON task_parameters, run_parameters INTO NAME column_name VALUE text)
    WHERE json_valid(text)
    UNION ALL
    SELECT nodes.id, integration, column_name,
           nodes.path || if(json_type(nodes.value) = 'ARRAY', '[]', '.' || child.key), child.value
    FROM nodes, json_each(nodes.value) AS child
    WHERE json_type(nodes.value) IN ('ARRAY', 'OBJECT')
)
SELECT integration, column_name, path,
       CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(value)) END AS json_type,
       count(*) AS leaves, count(DISTINCT id) AS task_runs
FROM nodes
WHERE len(json_keys(value)) = 0 AND json_array_length(value) = 0
GROUP BY ALL
