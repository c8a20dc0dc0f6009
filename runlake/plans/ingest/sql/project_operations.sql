-- with: landed_pages, records, typed_records, typed_rows
SELECT *, TIMESTAMP '2025-03-09' AS loaded_at FROM operation_rows
