-- The record that a backfill keeps for each id.
winners AS (
    SELECT * FROM typed_records
    WHERE per_page = 100 AND NOT rejected
    QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY page DESC, account_id DESC, pos DESC) = 1
)
