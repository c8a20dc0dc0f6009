-- with: stored_rows
SELECT entity, id, rule
FROM (
    SELECT entity, id,
           completed_at < started_at AS ends_before_start,
           started_at < created_at AS starts_before_creation,
           any_status IN ('SUCCESS', 'FAILED') AND completed_at IS NULL AS finished_without_end,
           any_status IN ('RUNNING', 'QUEUED') AND completed_at IS NOT NULL AS open_with_end,
           isfinite(operation_duration)
               AND abs(operation_duration - date_diff('microsecond', started_at, completed_at) / 1e6) > 1 AS duration_mismatch
    FROM stored_rows
) UNPIVOT (is_broken FOR rule IN (* EXCLUDE (entity, id)))
WHERE is_broken
