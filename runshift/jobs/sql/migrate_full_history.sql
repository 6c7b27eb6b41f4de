SELECT run_id AS source_run_id, key, new_run_id AS target_run_id, end_time, lifecycle_stage, points, first_step,
       last_step, value AS last_value
FROM (SELECT run_id, key, count(*) AS points, min(step) AS first_step, max(step) AS last_step
      FROM (SELECT DISTINCT * FROM src_metrics) GROUP BY ALL)
JOIN latest_metrics USING (run_id, key)
JOIN copied USING (run_id)
