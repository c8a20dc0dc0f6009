-- with: served_pages, records, stored_rows
SELECT account_id, entity, page, json IS NULL AS failed, coalesce(len(results), 0)::INTEGER AS records,
       results[1] ->> 'id' AS first_id
FROM (SELECT DISTINCT account_id, entities.entity, unnest([1, 2]) AS page, 100 AS per_page FROM service_replies, entities)
LEFT JOIN opened_pages USING (account_id, entity, page, per_page)
