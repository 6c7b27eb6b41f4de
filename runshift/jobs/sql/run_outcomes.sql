SELECT run_id, experiment_id, arg_min(stage, stage_rank) AS strict_stage,
       arg_min(stage, stage_rank) FILTER (stage <> 'artifacts') AS tolerant_stage, ok AND NOT files_ok AS files_lost
FROM attempted
LEFT JOIN (SELECT run_id, stage FROM run_faults
           UNION SELECT run_id, 'artifacts' FROM run_files WHERE unsafe OR size IS NULL) USING (run_id)
LEFT JOIN stages USING (stage)
GROUP BY run_id, experiment_id, ok, files_ok
