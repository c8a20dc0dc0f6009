-- Each record checked against its table's columns. fields maps a column to its typed value, as text.
table_columns AS (
    SELECT entity, column_name,
           CASE WHEN column_name IN ('task_parameters', 'run_parameters', 'dependencies') THEN 'JSON' ELSE column_type END AS kind,
           list_reduce(string_split(column_name, '_'), lambda key, word: key || upper(word[1]) || word[2:]) AS json_key
    FROM (SELECT 'pipeline_runs' AS entity, * FROM (DESCRIBE pipeline_runs)
          UNION ALL SELECT 'task_runs', * FROM (DESCRIBE task_runs)
          UNION ALL SELECT 'operations', * FROM (DESCRIBE operations))
    WHERE column_name <> 'loaded_at'
),
cells AS (
    SELECT response_id, pos, entity, column_name, record ->> json_key AS raw_value,
           CASE WHEN kind = 'JSON' THEN json_normalize(record -> json_key)::VARCHAR
                WHEN kind = 'VARCHAR' AND json_type(record -> json_key) IN ('OBJECT', 'ARRAY')
                     THEN json_normalize(record -> json_key)::VARCHAR
                WHEN kind = 'VARCHAR' THEN raw_value
                WHEN kind = 'TIMESTAMP' THEN
                     CASE WHEN regexp_full_match(raw_value, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?')
                          THEN try_cast(regexp_replace(raw_value, '(Z|[+-]\d\d:\d\d)$', '')[:26] AS TIMESTAMP)::VARCHAR END
                WHEN NOT regexp_full_match(raw_value, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') THEN NULL
                WHEN kind = 'DOUBLE' THEN try_cast(raw_value AS DOUBLE)::VARCHAR
                ELSE try_cast(raw_value AS DECIMAL(38, 0))::VARCHAR
           END AS value,
           CASE WHEN value IS NULL AND column_name = 'id' THEN 'null_id'
                WHEN value IS NULL AND raw_value IS NOT NULL THEN 'bad_value'
           END AS problem
    FROM records JOIN table_columns USING (entity)
),
judged_pages AS (
    SELECT * EXCLUDE (json, results), len(results) AS records,
           response_id IN (SELECT response_id FROM cells WHERE problem IS NOT NULL) AS rejected
    FROM opened_pages
    WHERE entity IN (SELECT entity FROM table_columns)
),
typed_records AS (
    SELECT * EXCLUDE (record), fields['id'] AS id,
           coalesce(fields['run_status'], fields['status'], fields['operation_status']) AS status,
           bool_or(faults > 0) OVER (PARTITION BY response_id) AS rejected
    FROM records
    JOIN (SELECT response_id, pos, map_from_entries(list((column_name, value))) AS fields, count(problem) AS faults
          FROM cells GROUP BY ALL) USING (response_id, pos)
)
