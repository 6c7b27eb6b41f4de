SELECT source_experiment_id, row_number() OVER (PARTITION BY experiment_id ORDER BY value, run_id)::INTEGER AS place,
       run_id AS source_run_id, value AS val_loss, ok, if(ok, new_run_id, NULL) AS target_run_id
FROM attempted JOIN latest_metrics USING (run_id)
WHERE status = 'FINISHED' AND lifecycle_stage = 'active' AND key = 'val_loss' AND isfinite(value)
QUALIFY place <= 3
