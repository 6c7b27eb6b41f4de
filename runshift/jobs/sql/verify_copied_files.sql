SELECT target_run_id, source_run_id, path,
       CASE WHEN t.run_id IS NULL THEN 'missing' WHEN s.run_id IS NULL THEN 'extra'
            WHEN s.size IS NULL OR t.size IS NULL OR t.checksum IS NULL THEN 'unverifiable'
            WHEN s.size <> t.size OR s.checksum <> t.checksum THEN 'changed' END AS problem,
       s.size AS source_size, t.size AS target_size
FROM (SELECT * FROM live_pairs JOIN run_files ON run_id = source_run_id) s
FULL JOIN (SELECT * FROM live_pairs JOIN target_files ON run_id = target_run_id) t
USING (target_run_id, source_run_id, path)
WHERE problem IS NOT NULL
