SELECT run_id AS source_run_id, new_run_id AS target_run_id, experiment_name, tags, params, metrics FROM copied
