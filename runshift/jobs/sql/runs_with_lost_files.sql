WITH bad_paths AS (
    SELECT run_id, min(path) FILTER (unsafe) AS unsafe_path, min(path) FILTER (size IS NULL) AS unreadable_path
    FROM run_files GROUP BY run_id
), first_file_faults AS (
    SELECT run_id, error FROM run_faults WHERE stage = 'artifacts'
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at, error NULLS LAST) = 1
)
SELECT run_id AS source_run_id, source_experiment_id, experiment_name,
       CASE WHEN unsafe_path IS NOT NULL THEN 'unsafe'
            WHEN unreadable_path IS NOT NULL THEN 'unreadable'
            ELSE 'fault' END AS cause,
       coalesce(unsafe_path, unreadable_path) AS path, error, files AS files_lost, bytes AS bytes_lost
FROM copied LEFT JOIN bad_paths USING (run_id) LEFT JOIN first_file_faults USING (run_id)
WHERE NOT files_ok
