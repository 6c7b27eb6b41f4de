SELECT run_id AS source_run_id, arg_min(stage, stage_rank) AS first_stage,
       arg_min(stage, stage_rank) FILTER (error IS NULL OR NOT regexp_matches(error, '^(?i)(timeout|throttled)'))
           AS retry_stage,
       retry_stage IS NULL AS recovered, if(recovered, new_run_id, NULL) AS target_run_id
FROM attempted JOIN run_faults USING (run_id) JOIN stages USING (stage)
WHERE stage <> 'artifacts'
GROUP BY run_id, new_run_id
