SELECT run_id, experiment_id, count(*) OVER (PARTITION BY experiment_id, content) AS group_size,
       first_value(run_id) OVER (PARTITION BY experiment_id, content ORDER BY start_time NULLS LAST, run_id) AS keep_run_id
FROM tgt_runs
JOIN (SELECT run_id, list((kind, key, text_value, metric_value) ORDER BY kind, key) AS content
      FROM target_entries WHERE NOT is_store_tag GROUP BY 1) USING (run_id)
QUALIFY group_size > 1
