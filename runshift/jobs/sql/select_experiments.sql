SELECT experiment_id, name FROM src_experiments
