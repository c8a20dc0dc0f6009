WITH marked AS (
    SELECT *, started_at > max(completed_at) OVER (
               PARTITION BY connection_id ORDER BY started_at, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS follows_a_pause
    FROM task_runs WHERE connection_id IS NOT NULL AND started_at < completed_at
),
spells AS (
    SELECT connection_id, count(*) AS intervals, sum(date_diff('microsecond', started_at, completed_at) / 1e6) AS summed,
           date_diff('microsecond', min(started_at), max(completed_at)) / 1e6 AS seconds
    FROM (SELECT *, count(*) FILTER (follows_a_pause) OVER (PARTITION BY connection_id ORDER BY started_at, id) AS spell FROM marked)
    GROUP BY connection_id, spell
)
SELECT connection_id, sum(intervals)::BIGINT AS task_runs, sum(summed) AS task_seconds, count(*) AS spells,
       sum(seconds) AS busy_seconds, max(seconds) AS longest_spell_seconds
FROM spells
GROUP BY connection_id
