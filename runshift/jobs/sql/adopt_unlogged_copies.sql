WITH identities AS (
    SELECT side, run_id, status, name,
           max(text_value) FILTER (kind = 'tag' AND key = 'sys.runName') AS run_name,
           list((key, text_value) ORDER BY key) FILTER (kind = 'param') AS param_list,
           coalesce(list(key) FILTER (kind = 'metric'), []) AS metric_keys
    FROM (
        SELECT 'source' AS side, run_id, status, name, kind, key, text_value
        FROM src_runs JOIN src_experiments USING (experiment_id) JOIN source_entries USING (run_id)
        UNION ALL SELECT 'target', run_id, status, name, kind, key, text_value
        FROM tgt_runs JOIN tgt_experiments USING (experiment_id) JOIN target_entries USING (run_id)
    )
    GROUP BY ALL
)
SELECT t.run_id AS target_run_id, min(s.run_id) AS source_run_id
FROM identities t JOIN identities s USING (name, run_name)
WHERE t.side = 'target' AND s.side = 'source' AND t.param_list IS NOT DISTINCT FROM s.param_list
  AND t.run_id NOT IN (SELECT target_run_id FROM copy_ledger)
GROUP BY t.run_id HAVING count(*) = 1 AND bool_and(s.status = t.status AND list_has_all(t.metric_keys, s.metric_keys))
