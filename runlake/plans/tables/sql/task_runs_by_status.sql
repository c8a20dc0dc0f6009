SELECT * FROM task_runs WHERE status = 'SUCCESS'
