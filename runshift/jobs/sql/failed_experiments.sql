SELECT experiment_id AS source_experiment_id, name AS experiment_name, list_sort(list_distinct(list(error))) AS errors,
       (SELECT count(*) FROM src_runs r WHERE r.experiment_id = e.experiment_id) AS runs_left_behind
FROM src_experiments e JOIN experiment_faults USING (experiment_id)
GROUP BY experiment_id, name
