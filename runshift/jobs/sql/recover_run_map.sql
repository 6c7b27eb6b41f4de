WITH identities AS (
    SELECT side, run_id, name, max(text_value) FILTER (kind = 'tag' AND key = 'sys.runName') AS run_name,
           coalesce(list((key, text_value) ORDER BY key) FILTER (kind = 'param'), []) AS params
    FROM (SELECT 'source' AS side, run_id, name, kind, key, text_value
          FROM src_runs JOIN src_experiments USING (experiment_id) LEFT JOIN source_entries USING (run_id)
          UNION ALL
          SELECT 'target', run_id, name, kind, key, text_value
          FROM tgt_runs LEFT JOIN tgt_experiments USING (experiment_id) LEFT JOIN target_entries USING (run_id))
    GROUP BY ALL
)
SELECT t.run_id AS target_run_id, count(s.run_id) AS candidates, if(candidates = 1, min(s.run_id), NULL) AS source_run_id
FROM identities t
LEFT JOIN identities s ON s.side = 'source' AND s.name = t.name AND s.run_name = t.run_name AND s.params = t.params
WHERE t.side = 'target'
GROUP BY t.run_id
