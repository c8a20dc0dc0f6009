-- with: landed_pages, records
SELECT refresh_id, entity, id, if(id IS NULL, 'null_id', 'repeated_id') AS problem,
       count(*) AS occurrences, count(DISTINCT response_id) AS responses
FROM (SELECT *, record ->> 'id' AS id FROM records)
GROUP BY refresh_id, entity, id
HAVING id IS NULL OR count(*) > 1
