SELECT target_run_id, source_run_id, kind, key,
       CASE WHEN t.run_id IS NULL THEN 'missing' WHEN s.run_id IS NULL THEN 'extra' ELSE 'changed' END AS problem
FROM (SELECT * FROM live_pairs JOIN source_entries ON run_id = source_run_id WHERE NOT is_store_tag) s
FULL JOIN (SELECT * FROM live_pairs JOIN target_entries ON run_id = target_run_id WHERE NOT is_store_tag) t
USING (target_run_id, source_run_id, kind, key)
WHERE s.run_id IS NULL OR t.run_id IS NULL
   OR s.text_value IS DISTINCT FROM t.text_value OR s.metric_value IS DISTINCT FROM t.metric_value
