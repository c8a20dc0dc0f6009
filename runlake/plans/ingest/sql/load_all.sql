-- with: landed_pages, records, typed_records, last_fetched, stored_rows
SELECT *, format('Successfully processed {} {} (inserted new or updated existing)', processed, replace(entity, '_', ' ')) AS message
FROM (
    SELECT entity,
           (SELECT count(*) FROM judged_pages WHERE entity = e.entity) AS pages,
           (SELECT count(*) FROM judged_pages WHERE entity = e.entity AND is_error) AS error_pages,
           (SELECT count(*) FROM judged_pages WHERE entity = e.entity AND rejected) AS rejected_pages,
           (SELECT count(*) FROM typed_records WHERE entity = e.entity AND NOT rejected) AS processed,
           (SELECT count(*) FROM winners ANTI JOIN stored_rows USING (entity, id) WHERE entity = e.entity) AS inserted,
           (SELECT count(*) FROM winners SEMI JOIN stored_rows USING (entity, id) WHERE entity = e.entity) AS updated,
           (SELECT count(*) FROM (SELECT entity, id FROM winners UNION SELECT entity, id FROM stored_rows)
            WHERE entity = e.entity) AS table_rows
    FROM entities AS e
)
