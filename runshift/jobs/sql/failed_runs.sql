SELECT run_id AS failed_run_id, experiment_name, source_experiment_id, stage, error
FROM attempted JOIN run_faults USING (run_id) JOIN stages USING (stage)
WHERE stage <> 'artifacts'
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY stage_rank, logged_at, error NULLS LAST) = 1
