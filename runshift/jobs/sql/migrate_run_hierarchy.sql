SELECT c.run_id AS source_run_id, c.new_run_id AS target_run_id, t.value AS source_parent_id,
       CASE WHEN t.value IS NULL THEN 'none' WHEN t.value = c.run_id THEN 'self' WHEN known.run_id IS NULL THEN 'unknown'
            WHEN p.run_id IS NULL THEN 'not_copied' ELSE 'kept' END AS link,
       if(link = 'kept', p.new_run_id, NULL) AS target_parent_id
FROM copied c
LEFT JOIN run_tags t ON t.run_id = c.run_id AND t.key = 'sys.parentRunId' AND t.value <> ''
LEFT JOIN src_runs known ON known.run_id = t.value
LEFT JOIN copied p ON p.run_id = t.value
