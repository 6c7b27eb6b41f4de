SELECT run_id, experiment_id, status, start_time, end_time, lifecycle_stage, artifact_uri FROM tgt_runs
UNION ALL
SELECT new_run_id, target_experiment_id, status, coalesce(start_time, 1760000000000), NULL, 'active',
       rtrim(target_location, '/') || '/' || new_run_id || '/artifacts'
FROM copied
