SELECT run_id AS source_run_id, new_run_id AS target_run_id, experiment_name, target_experiment_id, status,
       coalesce(start_time, 1760000000000) AS start_time, 'active' AS lifecycle_stage,
       rtrim(target_location, '/') || '/' || new_run_id || '/artifacts' AS artifact_uri
FROM copied
