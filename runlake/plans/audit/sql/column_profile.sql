-- with: stored_rows
WITH figures AS (
    SELECT entity,
           {'rows': count(id), 'filled': count(COLUMNS(* EXCLUDE (entity))),
            'different': count(DISTINCT COLUMNS(* EXCLUDE (entity))),
            'longest': max(length(COLUMNS(* EXCLUDE (entity))::VARCHAR))}
    FROM (SELECT * FROM entities LEFT JOIN stored_rows USING (entity))
    GROUP BY entity
),
table_columns AS (
    SELECT 'pipeline_runs' AS entity, * FROM (DESCRIBE pipeline_runs)
    UNION ALL SELECT 'task_runs', * FROM (DESCRIBE task_runs)
    UNION ALL SELECT 'operations', * FROM (DESCRIBE operations)
)
SELECT entity, column_name, profile.rows AS table_rows, profile.rows - profile.filled AS null_values,
       profile.different AS distinct_values, if(column_type = 'VARCHAR', profile.longest, NULL)::INTEGER AS max_length
FROM (UNPIVOT figures ON COLUMNS(* EXCLUDE (entity)) INTO NAME column_name VALUE profile)
JOIN table_columns USING (entity, column_name)
