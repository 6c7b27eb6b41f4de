SELECT *, key = 'sys.parentRunId' AS strict_too
FROM run_tags
WHERE key IN (SELECT key FROM store_tags) AND run_id IN (SELECT run_id FROM src_runs)
