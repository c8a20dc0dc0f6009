-- with: landed_pages, records, typed_records, typed_rows
WITH winners AS (
    SELECT response_id, pos, id, faults FROM typed_records
    WHERE entity = 'operations' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page DESC, response_id DESC, pos DESC) = 1
)
SELECT *, 0 AS bad_values FROM operations ANTI JOIN winners USING (id)
UNION ALL
SELECT operation_rows.* EXCLUDE (response_id, pos), TIMESTAMP '2025-03-09', faults::INTEGER
FROM operation_rows JOIN winners USING (response_id, pos)
