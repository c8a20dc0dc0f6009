-- The columns that the three tables share, after the winners have been upserted.
merged_overview AS (
    SELECT entity, id, any_status AS status, account_id, message, started_at, completed_at, loaded_at
    FROM stored_rows ANTI JOIN winners USING (entity, id)
    UNION ALL
    SELECT entity, id, status, fields['account_id'], fields['message'], fields['started_at']::TIMESTAMP,
           fields['completed_at']::TIMESTAMP, TIMESTAMP '2025-03-09'
    FROM winners
)
