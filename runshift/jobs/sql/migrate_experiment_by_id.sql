SELECT run_id AS source_run_id, ok, if(ok, new_run_id, NULL) AS target_run_id,
       if(ok, tags, 0) AS tags, if(ok, params, 0) AS params, if(ok, metrics, 0) AS metrics,
       if(ok AND files_ok, files, 0) AS files, if(ok AND files_ok, bytes, 0) AS bytes
FROM attempted
WHERE experiment_id = '1'
