SELECT run_id AS source_run_id, experiment_name, value AS val_loss, ok, if(ok, new_run_id, NULL) AS target_run_id
FROM attempted JOIN latest_metrics USING (run_id)
WHERE status = 'FINISHED' AND key = 'val_loss' AND value < 0.5
  AND run_id IN (SELECT run_id FROM src_params WHERE key = 'optimizer' AND value = 'adam')
  AND run_id NOT IN (SELECT run_id FROM src_tags WHERE key = 'review' AND value = 'drop')
