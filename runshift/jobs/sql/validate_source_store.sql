WITH records AS (
    SELECT 'src_tags' AS table_name, run_id, key AS item FROM src_tags
    UNION ALL SELECT 'src_params', run_id, key FROM src_params
    UNION ALL SELECT 'src_metrics', run_id, key FROM src_metrics
    UNION ALL SELECT 'src_artifacts', run_id, path FROM src_artifacts
)
SELECT *, count(*) AS occurrences
FROM (
    SELECT *, 'unknown_run' AS problem FROM records WHERE run_id NOT IN (SELECT run_id FROM src_runs)
    UNION ALL
    SELECT *, 'repeated' FROM records WHERE table_name <> 'src_metrics'
    QUALIFY count(*) OVER (PARTITION BY table_name, run_id, item) > 1
    UNION ALL
    SELECT 'src_artifacts', run_id, path, 'unsafe_path' FROM src_artifacts
    WHERE list_has_any(string_split(path, '/'), ['', '.', '..'])
    UNION ALL
    SELECT 'src_artifacts', run_id, path, 'unreadable' FROM src_artifacts WHERE content IS NULL
    UNION ALL
    SELECT 'src_runs', run_id, experiment_id, 'unknown_experiment' FROM src_runs
    WHERE experiment_id NOT IN (SELECT experiment_id FROM src_experiments)
    UNION ALL
    SELECT 'src_runs', run_id, experiment_id, 'ends_before_start' FROM src_runs WHERE end_time < start_time
)
GROUP BY ALL
