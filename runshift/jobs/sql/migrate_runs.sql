SELECT run_id AS source_run_id, experiment_id AS source_experiment_id, ok, ok AND NOT files_ok AS files_lost,
       if(ok, new_run_id, NULL) AS target_run_id
FROM run_facts WHERE experiment_id NOT IN (SELECT source_experiment_id FROM migrated)
