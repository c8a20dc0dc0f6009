SELECT integration,
       message.string_split(chr(10))[1]
              .regexp_replace('''[^'']*''', '?', 'g')
              .regexp_replace('[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g')
              .translate('ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
              .regexp_replace('[ \t\r]+', ' ', 'g')
              .trim(' ') AS signature,
       count(*) AS failures, count(DISTINCT task_id) AS tasks, min(created_at) AS first_at, max(created_at) AS last_at,
       min(id) AS example_id
FROM task_runs
WHERE status = 'FAILED'
GROUP BY ALL
