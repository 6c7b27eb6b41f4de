SELECT 'existing' AS origin, run_id AS origin_run_id, run_id AS target_run_id, status, start_time, lifecycle_stage,
       coalesce(len(params), 0) AS params
FROM tgt_runs
WHERE experiment_id IN (SELECT experiment_id FROM tgt_experiments WHERE name = '/Shared/forecast/demand')
UNION ALL
SELECT 'copied', run_id, new_run_id, status, coalesce(start_time, 1760000000000), 'active', params
FROM copied
WHERE experiment_name = '/Shared/forecast/demand'
