SELECT source_experiment_id, experiment_name, created, target_experiment_id, count(run_id) AS total_runs,
       count(*) FILTER (ok) AS successful_runs, count(*) FILTER (NOT ok) AS failed_runs
FROM migrated_with_runs
GROUP BY ALL
