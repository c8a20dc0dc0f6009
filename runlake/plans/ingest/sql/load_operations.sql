-- with: landed_pages, records, typed_records, last_fetched, typed_rows
SELECT * FROM operations WHERE id NOT IN (SELECT id FROM winners WHERE entity = 'operations')
UNION ALL
SELECT * EXCLUDE (response_id, pos), TIMESTAMP '2025-03-09' FROM operation_rows SEMI JOIN winners USING (response_id, pos)
