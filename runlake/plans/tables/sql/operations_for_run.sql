SELECT * FROM operations WHERE pipeline_run_id = 'pr-cbb0bf3584112be1'
