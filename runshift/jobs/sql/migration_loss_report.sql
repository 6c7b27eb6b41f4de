SELECT source_experiment_id, count(*) AS copied_runs, sum(coalesce(points, 0) - metrics)::BIGINT AS points_lost,
       count(end_time) AS end_times_lost, sum(all_tags - tags)::BIGINT AS tags_lost,
       count(*) FILTER (lifecycle_stage = 'deleted') AS runs_undeleted, sum(if(files_ok, 0, files))::BIGINT AS files_lost
FROM copied
LEFT JOIN (SELECT run_id, count(*) AS points FROM (SELECT DISTINCT * FROM src_metrics) GROUP BY 1) USING (run_id)
GROUP BY 1
