SELECT run_id, start_time, coalesce(start_time, 1760000000000) AS tolerant_start_time, 1760000000000 AS strict_start_time
FROM src_runs
