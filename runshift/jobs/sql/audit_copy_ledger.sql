SELECT target_run_id, source_run_id, batch_id, row_number() OVER copies::INTEGER AS copy_number,
       lag(batch_id) OVER copies AS previous_batch_id,
       CASE WHEN s.run_id IS NULL AND t.run_id IS NULL THEN 'both_gone' WHEN s.run_id IS NULL THEN 'source_gone'
            WHEN t.run_id IS NULL THEN 'target_gone' ELSE 'both_present' END AS state
FROM (SELECT DISTINCT * FROM copy_ledger)
LEFT JOIN src_runs s ON s.run_id = source_run_id
LEFT JOIN tgt_runs t ON t.run_id = target_run_id
WINDOW copies AS (PARTITION BY source_run_id ORDER BY copied_at, target_run_id)
