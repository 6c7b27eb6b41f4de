SELECT source_experiment_id, experiment_name,
       count(*) FILTER (ok AND files_ok) || '/' || count(run_id) || ' successful' AS summary
FROM migrated_with_runs
GROUP BY ALL
