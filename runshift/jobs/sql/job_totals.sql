SELECT (SELECT count(*) FROM src_experiments) AS experiments_selected,
       count(DISTINCT source_experiment_id) AS experiments_migrated, count(run_id) AS total_runs,
       count(*) FILTER (ok) AS successful_runs, count(*) FILTER (NOT ok) AS failed_runs,
       CASE WHEN experiments_migrated = 0 THEN 'no_results' WHEN failed_runs > 0 THEN 'some_failed'
            ELSE 'all_succeeded' END AS verdict
FROM migrated_with_runs
