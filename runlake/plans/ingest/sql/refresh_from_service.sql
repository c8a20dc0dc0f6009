-- with: served_pages, records, typed_records, stored_rows
WITH outcomes AS (
    SELECT account_id, entity, response_id,
           CASE WHEN json IS NULL THEN 'failed'
                WHEN response_id IN (SELECT response_id FROM judged_pages WHERE rejected) THEN 'rejected'
                ELSE 'loaded' END AS outcome
    FROM (SELECT DISTINCT account_id, entities.entity, 1 AS page, 100 AS per_page FROM service_replies, entities)
    LEFT JOIN source_pages USING (account_id, entity, page, per_page)
),
loaded AS (
    SELECT response_id, id, stored_rows.id IS NULL AS is_new
    FROM typed_records LEFT JOIN stored_rows USING (entity, id)
    WHERE NOT rejected
)
SELECT account_id, entity, outcome, count(id) AS processed, count(DISTINCT id) FILTER (is_new) AS new_ids,
       CASE WHEN outcome <> 'rejected'
            THEN format('Successfully processed {} {} (inserted new or updated existing)', processed, replace(entity, '_', ' '))
       END AS message
FROM outcomes LEFT JOIN loaded USING (response_id)
GROUP BY account_id, entity, outcome
