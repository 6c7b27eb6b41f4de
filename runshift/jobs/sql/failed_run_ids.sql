SELECT source_experiment_id, experiment_name, count(*) FILTER (NOT ok) AS failed_runs,
       coalesce(list(run_id ORDER BY run_id) FILTER (NOT ok), []) AS failed_run_ids
FROM migrated_with_runs
GROUP BY ALL
