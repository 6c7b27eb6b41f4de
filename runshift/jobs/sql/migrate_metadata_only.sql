SELECT source_experiment_id, experiment_name, count(*) FILTER (ok) AS successful_runs,
       count(*) FILTER (NOT ok) AS failed_runs, coalesce(sum(strict_tags) FILTER (ok), 0)::BIGINT AS tags,
       coalesce(sum(params) FILTER (ok), 0)::BIGINT AS params, coalesce(sum(metrics) FILTER (ok), 0)::BIGINT AS metrics
FROM migrated_with_runs
GROUP BY 1, 2
