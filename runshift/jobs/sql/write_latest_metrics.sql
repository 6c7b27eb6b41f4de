SELECT run_id AS source_run_id, new_run_id AS target_run_id, key, value FROM copied JOIN latest_metrics USING (run_id)
