SELECT target_experiment_id AS experiment_id, experiment_name AS name, target_location AS artifact_location,
       'active' AS lifecycle_stage
FROM migrated
WHERE created
