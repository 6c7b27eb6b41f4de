SELECT source_experiment_id, experiment_name, target_experiment_id, count(run_id) AS total_runs,
       count(*) FILTER (ok AND files_ok) AS successful_runs, count(*) FILTER (NOT (ok AND files_ok)) AS failed_runs,
       successful_runs || '/' || total_runs || ' successful' AS summary,
       coalesce(sum(strict_tags) FILTER (ok AND files_ok), 0)::BIGINT AS tags,
       coalesce(sum(files) FILTER (ok AND files_ok), 0)::BIGINT AS files
FROM migrated_with_runs
GROUP BY 1, 2, 3
