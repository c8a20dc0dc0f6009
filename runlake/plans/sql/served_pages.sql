-- The last recorded reply to each request. json is null where the request failed.
source_pages AS (
    SELECT reply_id AS response_id, account_id, entity, page, per_page, status_code,
           CASE WHEN status_code NOT BETWEEN 400 AND 599 AND json_valid(payload) THEN payload::JSON END AS json
    FROM service_replies
    QUALIFY reply_id = max(reply_id) OVER (PARTITION BY account_id, entity, page, per_page)
)
