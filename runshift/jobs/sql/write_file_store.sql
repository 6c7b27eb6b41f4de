SELECT experiment_id, name, count(*) FILTER (tbl = 'runs') AS runs, count(*) FILTER (tbl = 'tags') AS tags,
       count(*) FILTER (tbl = 'params') AS params, count(*) FILTER (tbl = 'metrics') AS metrics,
       count(*) FILTER (tbl = 'files') AS files
FROM src_experiments
LEFT JOIN src_runs USING (experiment_id)
LEFT JOIN (
    SELECT run_id, 'runs' AS tbl FROM src_runs
    UNION ALL SELECT run_id, 'tags' FROM src_tags
    UNION ALL SELECT run_id, 'params' FROM src_params
    UNION ALL SELECT run_id, 'metrics' FROM src_metrics
    UNION ALL SELECT run_id, 'files' FROM src_artifacts
) USING (run_id)
GROUP BY ALL
