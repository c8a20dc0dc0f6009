-- with: landed_pages, records, typed_records
SELECT response_id, entity, records, if(rejected, 0, records) AS processed,
       format('Successfully processed {} {} (inserted new or updated existing)', processed, replace(entity, '_', ' ')) AS message
FROM judged_pages
