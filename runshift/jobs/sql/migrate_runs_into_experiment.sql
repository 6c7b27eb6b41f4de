SELECT run_id AS source_run_id, new_run_id AS target_run_id, '3' AS target_experiment_id, status,
       1760000000000 AS start_time, u.value AS owner, files
FROM run_facts LEFT JOIN (SELECT * FROM run_tags WHERE key = 'sys.user') u USING (run_id)
WHERE ok AND files_ok
