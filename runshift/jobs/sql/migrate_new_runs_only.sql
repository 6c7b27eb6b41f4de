SELECT run_id AS source_run_id,
       CASE WHEN target_run_id IS NOT NULL THEN 'skipped' WHEN ok THEN 'copied' ELSE 'failed' END AS action,
       target_run_id AS existing_run_id, if(action = 'copied', a.new_run_id, NULL) AS new_run_id
FROM attempted a LEFT JOIN newest_copies c ON c.source_run_id = a.run_id
