-- with: landed_pages, records, typed_records, last_fetched, stored_rows
WITH stored_cells AS (
    SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM stored_rows)
    UNPIVOT INCLUDE NULLS (stored FOR column_name IN (* EXCLUDE (entity, id)))
),
differences AS (
    SELECT entity, id,
           string_agg(column_name, ',' ORDER BY column_name) FILTER (
               fields[column_name] IS DISTINCT FROM
               CASE WHEN kind = 'JSON' AND json_valid(stored) THEN json_normalize(stored)::VARCHAR ELSE stored END
           ) AS changed_columns
    FROM winners JOIN stored_cells USING (entity, id) JOIN table_columns USING (entity, column_name)
    GROUP BY entity, id
)
SELECT entity, id,
       CASE WHEN differences.id IS NULL THEN 'insert' WHEN changed_columns IS NULL THEN 'unchanged' ELSE 'update' END AS action,
       changed_columns, response_id
FROM winners LEFT JOIN differences USING (entity, id)
