WITH suspects AS (
    SELECT run_id, name, start_time,
           coalesce(['param:' || p.key FOR p IN params], []) || coalesce(['metric:' || m.key FOR m IN metrics], []) AS keys
    FROM tgt_runs JOIN tgt_experiments USING (experiment_id)
    WHERE status = 'RUNNING' AND run_id NOT IN (SELECT target_run_id FROM copy_ledger)
), origins AS (
    SELECT run_id, name, start_time, coalesce(list(kind || ':' || key) FILTER (kind <> 'tag'), []) AS keys
    FROM src_runs JOIN src_experiments USING (experiment_id) LEFT JOIN source_entries USING (run_id)
    GROUP BY ALL
), sole AS (
    SELECT t.run_id AS target_run_id, min(s.run_id) AS run_id
    FROM suspects t JOIN origins s USING (name, start_time)
    WHERE list_has_all(s.keys, t.keys) AND len(s.keys) > len(t.keys)
    GROUP BY t.run_id HAVING count(*) = 1
), added AS (
    SELECT target_run_id, s.kind, 0 AS size
    FROM sole JOIN source_entries s USING (run_id)
    ANTI JOIN target_entries t ON t.run_id = target_run_id AND t.kind = s.kind AND t.key = s.key
    WHERE NOT s.is_store_tag
    UNION ALL
    SELECT target_run_id, 'file', s.size
    FROM sole JOIN run_files s USING (run_id)
    ANTI JOIN target_files t ON t.run_id = target_run_id AND t.path = s.path
    WHERE s.run_id NOT IN (SELECT run_id FROM run_files WHERE unsafe OR size IS NULL)
)
SELECT target_run_id, run_id AS source_run_id, status, count(*) FILTER (kind = 'tag') AS tags_added,
       count(*) FILTER (kind = 'param') AS params_added, count(*) FILTER (kind = 'metric') AS metrics_added,
       count(*) FILTER (kind = 'file') AS files_added, coalesce(sum(size), 0)::BIGINT AS bytes_added
FROM sole JOIN src_runs USING (run_id) LEFT JOIN added USING (target_run_id)
GROUP BY target_run_id, run_id, status
