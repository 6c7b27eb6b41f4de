SELECT * FROM run_tags WHERE key <> 'sys.parentRunId'
