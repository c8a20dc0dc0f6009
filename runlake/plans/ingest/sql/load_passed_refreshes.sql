-- with: landed_pages, records, typed_records, last_passed, stored_rows, merged_overview
SELECT * FROM merged_overview
