SELECT target_run_id, source_run_id, t.status AS old_status, s.status
FROM live_pairs JOIN src_runs s ON s.run_id = source_run_id JOIN tgt_runs t ON t.run_id = target_run_id
WHERE s.status IS DISTINCT FROM t.status
