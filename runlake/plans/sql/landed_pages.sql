-- The landed responses, each once. json is null where the body is not JSON.
source_pages AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS json
    FROM (SELECT DISTINCT * FROM api_pages)
)
