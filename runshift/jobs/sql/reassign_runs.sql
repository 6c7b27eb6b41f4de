SELECT run_id, experiment_id, experiment_name, target_experiment_id FROM attempted
