-- with: served_pages, records, typed_records, last_requested, stored_rows, merged_overview
SELECT * FROM merged_overview
