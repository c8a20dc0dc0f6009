SELECT message, count(*) AS occurrences, (sum(count(*)) OVER ())::BIGINT AS total
FROM (SELECT message FROM task_runs WHERE status = 'FAILED'
      UNION ALL SELECT message FROM operations WHERE operation_status = 'FAILED')
WHERE message IS NOT NULL
GROUP BY message
QUALIFY 100 * occurrences >= total
