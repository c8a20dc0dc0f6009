-- with: landed_pages, records, typed_records
SELECT response_id, pos, column_name, entity, problem, raw_value FROM cells WHERE problem IS NOT NULL
