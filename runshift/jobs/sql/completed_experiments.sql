SELECT * FROM src_experiments WHERE experiment_id NOT IN (SELECT experiment_id FROM experiment_faults)
