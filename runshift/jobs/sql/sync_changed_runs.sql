WITH effects AS (
    SELECT target_run_id,
           CASE WHEN t.run_id IS NULL THEN 'inserted' WHEN s.run_id IS NULL THEN 'kept'
                WHEN s.text_value IS DISTINCT FROM t.text_value OR s.metric_value IS DISTINCT FROM t.metric_value
                THEN 'updated' ELSE 'unchanged' END AS effect
    FROM (SELECT * FROM newest_copies JOIN source_entries ON run_id = source_run_id WHERE NOT is_store_tag) s
    FULL JOIN (SELECT * FROM newest_copies JOIN target_entries ON run_id = target_run_id) t USING (target_run_id, kind, key)
)
SELECT source_run_id, target_run_id, s.status <> t.status AS status_changed,
       count(*) FILTER (effect = 'inserted') AS inserted, count(*) FILTER (effect = 'updated') AS updated,
       count(*) FILTER (effect = 'unchanged') AS unchanged, count(*) FILTER (effect = 'kept') AS kept
FROM newest_copies
JOIN src_runs s ON s.run_id = source_run_id
JOIN tgt_runs t ON t.run_id = target_run_id
LEFT JOIN effects USING (target_run_id)
GROUP BY ALL
