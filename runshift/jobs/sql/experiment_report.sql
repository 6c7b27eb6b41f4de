SELECT source_experiment_id, experiment_name, count(run_id) AS total_runs, count(*) FILTER (ok) AS successful_runs,
       count(*) FILTER (NOT ok) AS failed_runs, count(*) FILTER (ok AND NOT files_ok) AS runs_without_their_files
FROM migrated_with_runs
GROUP BY ALL
