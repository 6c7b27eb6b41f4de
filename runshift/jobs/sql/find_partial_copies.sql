WITH suspects AS (
    SELECT run_id, name, start_time, coalesce([p.key FOR p IN params], []) AS param_keys,
           coalesce([m.key FOR m IN metrics], []) AS metric_keys
    FROM tgt_runs JOIN tgt_experiments USING (experiment_id)
    WHERE status = 'RUNNING' AND run_id NOT IN (SELECT target_run_id FROM copy_ledger)
), origins AS (
    SELECT run_id, name, start_time, coalesce(list(key) FILTER (kind = 'param'), []) AS param_keys,
           coalesce(list(key) FILTER (kind = 'metric'), []) AS metric_keys
    FROM src_runs JOIN src_experiments USING (experiment_id) LEFT JOIN source_entries USING (run_id)
    GROUP BY ALL
)
SELECT t.run_id AS target_run_id, s.run_id AS source_run_id, len(s.param_keys) - len(t.param_keys) AS missing_params,
       len(s.metric_keys) - len(t.metric_keys) AS missing_metrics
FROM suspects t JOIN origins s USING (name, start_time)
WHERE list_has_all(s.param_keys, t.param_keys) AND list_has_all(s.metric_keys, t.metric_keys)
  AND missing_params + missing_metrics > 0
