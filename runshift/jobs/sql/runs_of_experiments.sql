SELECT run_id, experiment_id FROM attempted
