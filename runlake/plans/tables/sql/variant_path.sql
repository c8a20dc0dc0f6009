SELECT id,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END AS json_type,
       if(kind IN ('OBJECT', 'ARRAY'), json_normalize(found)::VARCHAR, found ->> '$') AS value
FROM (
    SELECT id, json_extract(CASE WHEN json_valid(task_parameters) THEN task_parameters END, '$.options.threads') AS found,
           json_type(found) AS kind
    FROM task_runs
)
