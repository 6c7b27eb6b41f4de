SELECT experiment_id, name, count(run_id) AS total_runs, count(*) FILTER (r.lifecycle_stage = 'deleted') AS deleted_runs,
       count(*) FILTER (files > 0) AS runs_with_files
FROM src_experiments LEFT JOIN run_facts r USING (experiment_id)
GROUP BY ALL
