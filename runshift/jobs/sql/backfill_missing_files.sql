SELECT target_run_id, s.path, source_run_id, if(t.path IS NULL, 'added', 'replaced') AS action, s.size, s.checksum
FROM newest_copies
JOIN run_files s ON s.run_id = source_run_id
LEFT JOIN target_files t ON t.run_id = target_run_id AND t.path = s.path
WHERE source_run_id IN (SELECT run_id FROM src_runs) AND NOT s.unsafe AND s.size IS NOT NULL
  AND (t.size IS DISTINCT FROM s.size OR t.checksum IS DISTINCT FROM s.checksum)
