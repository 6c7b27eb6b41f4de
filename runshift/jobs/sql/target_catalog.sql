SELECT name, false AS created, experiment_id, artifact_location, lifecycle_stage
FROM tgt_experiments
WHERE lifecycle_stage = 'active'
UNION ALL
SELECT experiment_name, true, target_experiment_id, target_location, 'active' FROM migrated WHERE created
