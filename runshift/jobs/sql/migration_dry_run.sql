SELECT e.experiment_id AS source_experiment_id, e.name AS experiment_name,
       CASE WHEN created IS NULL THEN 'skip' WHEN created THEN 'create' ELSE 'reuse' END AS action,
       count(run_id) AS runs, coalesce(sum(tags), 0)::BIGINT AS tags, coalesce(sum(params), 0)::BIGINT AS params,
       coalesce(sum(metrics), 0)::BIGINT AS metrics, coalesce(sum(files), 0)::BIGINT AS files,
       coalesce(sum(bytes), 0)::BIGINT AS bytes
FROM src_experiments e LEFT JOIN migrated_with_runs m ON m.source_experiment_id = e.experiment_id
GROUP BY 1, 2, 3
