SELECT * FROM task_runs
