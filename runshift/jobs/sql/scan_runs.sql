SELECT * FROM src_runs WHERE experiment_id IN (SELECT experiment_id FROM src_experiments)
