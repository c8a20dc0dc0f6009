SELECT task_id, count(*) AS task_runs, avg(y) AS mean_seconds,
       if(min(y) = max(y), 0, covar_pop(x, y) / var_pop(x)) AS seconds_per_day,
       if(min(y) = max(y), NULL, corr(x, y) ** 2) AS r_squared
FROM (
    SELECT task_id, date_diff('microsecond', TIMESTAMP '2025-01-01', started_at) / 1e6 / 86400 AS x, date_diff('microsecond', started_at, completed_at) / 1e6 AS y
    FROM task_runs WHERE status = 'SUCCESS' AND task_id IS NOT NULL AND started_at <= completed_at
)
GROUP BY task_id
HAVING count(*) >= 10 AND count(DISTINCT x) >= 2
